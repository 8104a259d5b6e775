"""History of provider scores and tracks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fibregrade.jobs.backfill import INPUTS, backfill
from fibregrade.operators import history, share_changes, trends
from fibregrade.operators.filters import filter_date_range
from fibregrade.plans import sql_terms as sql
from fibregrade.plans.period import BUSINESS_DATE, SETTLED_CYCLE
from fibregrade.rules import Cycle
from fibregrade.sources.outputs import OutputFolder
from fibregrade.sources.schemas import METRIC_SOURCES
from fibregrade.sources.warehouse import Warehouse


def inputs_backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first: date = SETTLED_CYCLE.start,
    last: date = SETTLED_CYCLE.end,
) -> DataFrame:
    """Backfill point-in-time provider inputs for a date range, for use in resolving disputes."""
    output = OutputFolder.at(spark, output_dir)
    backfill(Warehouse(spark, source_dir), output, first, last)
    return filter_date_range(output.read(INPUTS), "as_of", first, last)


def _daily_as_of_cte(table: str, key: str) -> str:
    return f"""known_{table} AS (
        SELECT DISTINCT ON (as_of, {key}) *
        FROM {sql.days("2023-12-16", "2024-01-15", "as_of")} JOIN {table} ON synced_at < as_of + 1
        ORDER BY synced_at DESC
    )"""


INPUTS_BACKFILL_SQL = f"""
WITH {_daily_as_of_cte("snapshots", "csp_id, snapshot_date")},
{_daily_as_of_cte("telemetry", "rollup_id")},
{_daily_as_of_cte("complaints", "complaint_id")},
providers AS (
    SELECT as_of, csp_id,
        first(s ORDER BY snapshot_date DESC NULLS LAST) AS newest,
        first(optical_ok_rate ORDER BY snapshot_date)
            FILTER (snapshot_date >= date_trunc('month', as_of)) AS op0
    FROM known_snapshots s WHERE csp_id IS NOT NULL GROUP BY ALL
), pings AS (
    SELECT as_of, csp_id, sum(optical_numerator)::BIGINT AS ok_pings,
        sum(optical_denominator)::BIGINT AS all_pings
    FROM known_telemetry WHERE signal_date >= as_of - 15 GROUP BY ALL
), tickets AS (
    SELECT as_of, csp_id, count(*) FILTER (resolved_within_tat) AS sla_ok, count(*) AS sla_tot
    FROM known_complaints JOIN providers USING (as_of, csp_id)
    WHERE primary_class = 'SERVICE_ISSUE'
        AND opened_at::DATE BETWEEN newest.lookback_start AND newest.lookback_end - 1
    GROUP BY ALL
)
SELECT as_of, csp_id, newest.active_connection_count AS conns, ok_pings, all_pings, sla_ok, sla_tot,
    {sql.track("op0")} AS track
FROM providers LEFT JOIN pings USING (as_of, csp_id) LEFT JOIN tickets USING (as_of, csp_id)
"""


def standing_changes(
    spark: SparkSession,
    source_dir: str,
    first: date = SETTLED_CYCLE.start,
    last: date = SETTLED_CYCLE.end,
) -> DataFrame:
    """Return a daily change feed of new providers, track changes and band changes."""
    source_dfs = Warehouse(spark, source_dir).read(*METRIC_SOURCES)
    return history.standing_changes(
        history.build_inputs_history(*source_dfs, first, last), first
    )


STANDING_CHANGES_SQL = f"""
WITH scored AS (
    SELECT *, if(track = 'A', {sql.percent("ok_pings", "all_pings")},
        {sql.percent("sla_ok", "sla_tot")}) AS score, {sql.band("score")} AS band
    FROM ({INPUTS_BACKFILL_SQL})
)
SELECT today.as_of, today.csp_id,
    CASE WHEN eve.csp_id IS NULL THEN 'appeared' WHEN eve.track <> today.track THEN 'track_changed'
        WHEN eve.band <> today.band THEN 'band_changed' END AS change_kind,
    eve.track AS old_track, today.track, eve.band AS old_band, today.band
FROM scored today LEFT JOIN scored eve ON eve.csp_id = today.csp_id AND eve.as_of = today.as_of - 1
WHERE today.as_of > DATE '2023-12-16' AND change_kind IS NOT NULL
"""


def optical_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rolling optical score and band per provider and day."""
    return trends.optical_trend(Warehouse(spark, source_dir)["telemetry"])


OPTICAL_TREND_SQL = f"""
WITH windows AS (
    SELECT d.csp_id, d.signal_date, sum(optical_numerator)::BIGINT AS ok_pings,
        sum(optical_denominator)::BIGINT AS all_pings, count(DISTINCT t.signal_date) AS window_dates
    FROM (SELECT DISTINCT csp_id, signal_date FROM telemetry WHERE is_active) d
    JOIN telemetry t ON t.is_active AND t.csp_id = d.csp_id
        AND t.signal_date BETWEEN d.signal_date - 15 AND d.signal_date
    GROUP BY ALL
)
SELECT *, {sql.percent("ok_pings", "all_pings")} AS pct, {sql.band("pct")} AS band FROM windows
"""


def sla_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the on-time resolution rate for each daily snapshot over its own lookback window."""
    return trends.sla_trend(
        *Warehouse(spark, source_dir).read("snapshots", "complaints")
    )


SLA_TREND_SQL = f"""
SELECT s.csp_id, snapshot_date, count(*) FILTER (resolved_within_tat) AS sla_ok,
    count(complaint_id) AS sla_tot, {sql.percent("sla_ok", "sla_tot")} AS pct
FROM (
    SELECT DISTINCT ON (csp_id, snapshot_date) * FROM snapshots
    WHERE is_active AND csp_id IS NOT NULL AND snapshot_date IS NOT NULL ORDER BY synced_at DESC
) s LEFT JOIN {sql.SERVICE_ROWS} c
    ON c.csp_id = s.csp_id AND opened_at::DATE BETWEEN lookback_start AND lookback_end - 1
GROUP BY s.csp_id, snapshot_date
"""


def track_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each provider's monthly track, flagging switches that change its graded metric."""
    return trends.track_history(Warehouse(spark, source_dir)["snapshots"])


TRACK_HISTORY_SQL = f"""
WITH months AS (
    SELECT DISTINCT ON (csp_id, month_start) csp_id,
        date_trunc('month', snapshot_date)::DATE AS month_start, optical_ok_rate AS baseline,
        {sql.track("optical_ok_rate")} AS track
    FROM snapshots WHERE is_active AND csp_id IS NOT NULL AND snapshot_date IS NOT NULL
    ORDER BY snapshot_date, synced_at DESC
), runs AS (
    SELECT *, year(month_start) * 12 + month(month_start)
        - row_number() OVER (PARTITION BY csp_id, track ORDER BY month_start) AS run
    FROM months
)
SELECT m.csp_id, m.month_start, m.baseline, m.track, p.track AS previous_track,
    coalesce((m.track = 'A') <> (p.track = 'A'), false) AS metric_switched,
    (row_number() OVER (PARTITION BY m.csp_id, m.track, run ORDER BY m.month_start))::INT
        AS months_on_track
FROM runs m
LEFT JOIN months p ON p.csp_id = m.csp_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
"""


def opt_in_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare optical scores before and after opt-in, with never-enrolled providers as controls."""
    return trends.opt_in_change(
        *Warehouse(spark, source_dir).read("telemetry", "enrollments")
    )


def _pooled_score_sql(predicate: str, start_offset: int) -> str:
    return f"""(
        SELECT if(sum(total) > 0, {sql.percent("sum(good)", "sum(total)")}, NULL) FROM rollups r
        WHERE {predicate} AND signal_date - opt_in_date BETWEEN {start_offset} AND {start_offset + 14}
    )"""


OPT_IN_CHANGE_SQL = f"""
WITH forms AS (
    SELECT lower(trim(csp_id, ' ')) AS id, min(opt_in_date) AS opt_in_date FROM enrollments
    WHERE id <> '' GROUP BY id
), rollups AS MATERIALIZED (
    SELECT lower(trim(csp_id, ' ')) AS id, signal_date, coalesce(optical_numerator, 0) AS good,
        optical_denominator AS total,
        lower(trim(csp_id, ' ')) NOT IN (SELECT id FROM forms) AS is_control
    FROM telemetry WHERE is_active AND id <> ''
)
SELECT id AS csp_id, opt_in_date,
    {_pooled_score_sql("r.id = f.id", -15)} AS before_pct,
    {_pooled_score_sql("r.id = f.id", 0)} AS after_pct,
    {_pooled_score_sql("is_control", -15)} AS control_before_pct,
    {_pooled_score_sql("is_control", 0)} AS control_after_pct
FROM forms f WHERE opt_in_date IS NOT NULL
"""


def optical_change_drivers(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Decompose each provider's cycle-over-cycle change in in-range rate into its drivers."""
    source_dfs = Warehouse(spark, source_dir).read("accounts", "device_pings")
    return share_changes.explain_share_change(*source_dfs, Cycle.holding(as_of))


OPTICAL_CHANGE_DRIVERS_SQL = f"""
WITH pings AS (
    SELECT csp_id, device_id, date_ist > DATE '2024-01-15' AS later,
        if(optical_avg >= -25, 100, 0) AS pct,
        bool_or(later) OVER device AS seen_later, bool_or(NOT later) OVER device AS seen_before,
        avg(pct) FILTER (later) OVER device AS own_later_pct
    FROM {sql.READINGS}
    JOIN (SELECT DISTINCT csp_id, partner_id FROM accounts WHERE is_active) USING (partner_id)
    WHERE csp_id IS NOT NULL AND date_ist BETWEEN DATE '2023-12-16' AND DATE '2024-02-15'
    WINDOW device AS (PARTITION BY csp_id, device_id)
)
SELECT csp_id, count(DISTINCT device_id) FILTER (seen_before AND seen_later) AS stayed_n,
    count(DISTINCT device_id) FILTER (NOT seen_later) AS left_n,
    count(DISTINCT device_id) FILTER (NOT seen_before) AS joined_n,
    avg(pct) FILTER (NOT later) AS before_pct,
    avg(pct) FILTER (NOT later AND seen_later) AS stayed_before_pct,
    avg(own_later_pct) FILTER (NOT later) AS same_mix_pct,
    avg(pct) FILTER (later AND seen_before) AS stayed_after_pct,
    avg(pct) FILTER (later) AS after_pct
FROM pings GROUP BY csp_id
"""
