"""Scorecards and summaries for providers and programme managers, built from the daily snapshot."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from fibregrade.jobs.refresh import build_snapshot
from fibregrade.operators import scorecards
from fibregrade.plans import sql_terms as sql
from fibregrade.plans.period import BUSINESS_DATE
from fibregrade.plans.reports import SCORED_RECORDS, scored_records
from fibregrade.plans.snapshot import NESTED_RECORDS
from fibregrade.sources.warehouse import Warehouse

# Each evening's snapshot is shown to providers the next morning.
_VIEW_DATE_OFFSET = timedelta(days=1)


def scorecard(
    spark: SparkSession,
    source_dir: str,
    as_of: date = BUSINESS_DATE,
    force_track: str | None = None,
) -> DataFrame:
    """Return provider scores, band, gap to target and cycle position for the day after `as_of`."""
    records_df = scored_records(spark, source_dir, as_of)
    return scorecards.scorecard(records_df, as_of + _VIEW_DATE_OFFSET, force_track)


SCORECARD_SQL = f"""
SELECT csp_id, if(track = 'A', 'A', 'B') AS shown_track, track = 'U' AS unclassified,
    {sql.percent("ok_pings", "all_pings")} AS optical_pct,
    {sql.percent("sla_ok", "sla_tot")} AS sla_pct,
    if(track = 'A', optical_pct, sla_pct) AS score, {sql.band("score")} AS band,
    if(score >= 79, 1, ceil(80 - score))::BIGINT AS gap,
    least(coalesce(score, 0), 100) AS progress,
    coalesce(sla_tot, 0) - coalesce(sla_ok, 0) AS late_n,
    DATE '2024-02-15' AS cycle_end, 15 AS days_left, if(track = 'A', 5, 15) AS window_days,
    days_left <= window_days AS in_window
FROM {SCORED_RECORDS}
"""


def campaign_scorecards(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return each provider's display values and report link for both campaign sites."""
    return scorecards.build_campaign_scorecards(
        scored_records(spark, source_dir, as_of)
    )


CAMPAIGN_SCORECARDS_SQL = f"""
WITH sites AS (
    SELECT csp_id, track, unnest(['A', 'B']) AS site_track,
        unnest([ok_pings, sla_ok]) AS good, unnest([all_pings, sla_tot]) AS total
    FROM {SCORED_RECORDS}
)
SELECT csp_id, site_track, {sql.band(sql.percent("good", "total"))} AS band,
    coalesce(round({sql.percent("good", "total")})::BIGINT::VARCHAR, '—') AS pct_text,
    if(site_track = 'A', {sql.format_indian_number("good")}, good::VARCHAR) AS good_text,
    if(site_track = 'A', {sql.format_indian_number("total")}, total::VARCHAR) AS total_text,
    {sql.report_link("csp_id", "track = 'A'")} AS report_link
FROM sites
"""


def next_actions(
    spark: SparkSession,
    source_dir: str,
    as_of: date = BUSINESS_DATE,
    force_track: str | None = None,
) -> DataFrame:
    """Return each provider's actions (fix, resolve or maintain) for the day after `as_of`."""
    snapshot_df = build_snapshot(Warehouse(spark, source_dir), as_of)
    return scorecards.build_next_actions(
        snapshot_df, as_of + _VIEW_DATE_OFFSET, force_track
    )


NEXT_ACTIONS_SQL = f"""
WITH records AS MATERIALIZED {NESTED_RECORDS}, actions AS (
    SELECT csp_id, 'A' AS shown_track, 'fix_devices' AS action_code, weak_n AS total_n,
        generate_subscripts(wk, 1) AS item_no, unnest(wk, recursive := true)
    FROM records WHERE track = 'A'
    UNION ALL BY NAME
    SELECT csp_id, 'B' AS shown_track, 'resolve_tickets' AS action_code, open_n AS total_n,
        generate_subscripts(tk, 1) AS item_no, unnest(tk, recursive := true)
    FROM records WHERE track <> 'A'
    UNION ALL BY NAME
    SELECT csp_id, if(track = 'A', 'A', 'B') AS shown_track,
        if(track = 'A', 'keep_optical', 'keep_sla') AS action_code, 0 AS total_n, 0 AS item_no
    FROM records WHERE if(track = 'A', weak_n, open_n) IS NULL
)
SELECT csp_id, item_no::INT AS item_no, shown_track, action_code, total_n,
    d AS device_id, v AS dbm, g AS age_days, a AS area,
    if(shown_track = 'A', 'rolling_average', 'window_open') AS notice
FROM actions
"""


def band_rollup(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Aggregate programme-wide metrics by track and band, with subtotals."""
    return scorecards.band_rollup(build_snapshot(Warehouse(spark, source_dir), as_of))


BAND_ROLLUP_SQL = f"""
SELECT coalesce(track, 'ALL') AS track, coalesce(band, 'ALL') AS band, count(*) AS providers,
    sum(conns)::BIGINT AS conns, sum(coalesce(weak_n, 0))::BIGINT AS weak_n,
    sum(coalesce(open_n, 0))::BIGINT AS open_n,
    {sql.percent("sum(coalesce(ok_pings, 0))", "sum(all_pings)")} AS optical_pct,
    {sql.percent("sum(sla_ok)", "sum(sla_tot)")} AS sla_pct
FROM {NESTED_RECORDS} r JOIN (SELECT csp_id, band FROM ({SCORECARD_SQL})) s USING (csp_id)
GROUP BY CUBE (r.track, s.band) HAVING count(*) > 0
"""


def provider_ranking(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Rank each scored provider among peers graded on the same metric."""
    return scorecards.provider_ranking(scored_records(spark, source_dir, as_of))


PROVIDER_RANKING_SQL = f"""
SELECT csp_id, shown_track, score, rank() OVER (peer ORDER BY score DESC) AS standing,
    count(*) OVER peer AS peers, (rank() OVER (peer ORDER BY score) - 1) / peers * 100 AS beats_pct,
    median(score) OVER peer AS peer_median
FROM ({SCORECARD_SQL}) WHERE score IS NOT NULL
WINDOW peer AS (PARTITION BY shown_track)
"""
