"""Outbound datasets: served scorecards, exported reports and campaign audiences."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibregrade.jobs import audiences, export
from fibregrade.jobs.refresh import Reports
from fibregrade.jobs.serve import serve
from fibregrade.operators.combine import union_by_name
from fibregrade.operators.metrics import COUNT_COLUMNS
from fibregrade.operators.records import flatten_lists
from fibregrade.plans import sql_terms as sql
from fibregrade.plans.history import TRACK_HISTORY_SQL
from fibregrade.plans.period import BUSINESS_DATE, REFRESH_TIME
from fibregrade.plans.reports import (
    OVERDUE_TICKETS_SQL,
    PROVIDER_INPUTS_SQL,
    WEAK_DEVICES_SQL,
)
from fibregrade.plans.snapshot import (
    NESTED_RECORDS,
    NORMALIZE_ACTION_ITEMS_SQL,
    PREFER_LIVE_SQL,
)
from fibregrade.plans.views import (
    RESOLVE_CAMPAIGN_SQL,
    RESOLVE_VIEWERS_SQL,
    SESSION_VIEWERS_SQL,
)
from fibregrade.sources.outputs import OutputFolder
from fibregrade.sources.warehouse import Warehouse
from fibregrade.streaming import snapshot
from fibregrade.streaming.runner import replay


def served_scorecards(
    spark: SparkSession, source_dir: str, now: datetime = REFRESH_TIME
) -> DataFrame:
    """Run the streaming refresh and serve each scorecard page view from its published documents."""
    warehouse = Warehouse(spark, source_dir)
    output = OutputFolder.scratch(spark)
    job = partial(snapshot.start, tables=warehouse, output=output, clock=lambda: now)
    replay(warehouse, ["telemetry", "device_pings"], job, deliveries=2, any_order=True)
    return serve([output.path], *warehouse.read("page_opens", "live_replies"))


SERVED_SCORECARDS_SQL = f"""
WITH stored AS MATERIALIZED {NESTED_RECORDS}, items AS (
    SELECT csp_id, 'stored' AS origin, 'A' AS shown_track, weak_n AS total_n,
        generate_subscripts(wk, 1) AS item_no, unnest(wk, recursive := true)
    FROM stored
    UNION ALL BY NAME
    SELECT csp_id, 'stored' AS origin, 'B' AS shown_track, open_n AS total_n,
        generate_subscripts(tk, 1) AS item_no, unnest(tk, recursive := true)
    FROM stored
    UNION ALL BY NAME
    SELECT id AS csp_id, 'live' AS origin, if(kind = 'device', 'A', 'B') AS shown_track, total_n,
        item_no, device_id AS d, dbm AS v, age_days AS g, area AS a
    FROM ({NORMALIZE_ACTION_ITEMS_SQL}) JOIN (
        SELECT DISTINCT ON (lower(csp_id)) lower(csp_id) AS id, reply_id
        FROM live_replies ORDER BY fetched_at DESC, reply_id DESC
    ) USING (reply_id)
), opens AS (
    SELECT open_id, csp_id, shown_track, origin,
        if(shown_track = 'A', {sql.percent("ok_pings", "all_pings")},
            {sql.percent("sla_ok", "sla_tot")}) AS score
    FROM ({SESSION_VIEWERS_SQL}) JOIN ({RESOLVE_CAMPAIGN_SQL}) USING (open_id)
    LEFT JOIN ({PREFER_LIVE_SQL}) USING (csp_id)
    WHERE open_id IN (SELECT open_id FROM ({RESOLVE_VIEWERS_SQL}) WHERE page = 'scorecard')
)
SELECT open_id, coalesce(i.item_no, 0)::INT AS item_no, csp_id, shown_track,
    coalesce(o.origin, if(csp_id IS NULL, 'no_id', 'not_ready')) AS origin, score,
    if(o.origin IS NULL, NULL, {sql.band("score")}) AS band,
    if(score IS NULL, NULL, greatest(1, ceil(80 - score)))::BIGINT AS gap,
    CASE WHEN i.item_no > 0 THEN if(shown_track = 'A', 'fix_devices', 'resolve_tickets')
        WHEN o.origin IS NOT NULL THEN if(shown_track = 'A', 'keep_optical', 'keep_sla')
    END AS action_code,
    if(o.origin IS NULL, NULL, coalesce(i.total_n, 0))::BIGINT AS total_n,
    d AS device_id, v AS dbm, g AS age_days, a AS area
FROM opens o LEFT JOIN items i USING (csp_id, origin, shown_track)
"""


def report_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Export the three reports sorted by provider, and read them back with their row numbers."""
    output = OutputFolder.at(spark, output_dir)
    export.export_reports(Warehouse(spark, source_dir), output, as_of)
    report_dfs = [
        export.read_in_order(output, name).withColumn("report_name", F.lit(name))
        for name in Reports._fields
    ]
    filled_tickets = F.transform(
        "tickets", lambda t: t.withField("age_days", F.zeroifnull(t["age_days"]))
    )
    return flatten_lists(
        union_by_name(*report_dfs).withColumn("tickets", filled_tickets)
    ).select(
        *(
            "report_name",
            "row_no",
            "csp_id",
            "track",
            "conns",
            *COUNT_COLUMNS,
            "op_month_start",
        ),
        F.coalesce("weak_n", "open_n").alias("total_n"),
        F.coalesce("worst", "tickets").alias("items"),
    )


REPORT_EXPORT_SQL = f"""
SELECT report_name,
    row_number() OVER (PARTITION BY report_name ORDER BY csp_id NULLS LAST) AS row_no,
    csp_id, track, conns, ok_pings, all_pings, sla_ok, sla_tot, op_month_start, total_n, items
FROM (
    SELECT 'provider_inputs' AS report_name, * FROM ({PROVIDER_INPUTS_SQL})
    UNION ALL BY NAME
    SELECT 'weak_devices' AS report_name, csp_id, weak_n AS total_n,
        string_agg(concat_ws(':', device_id, dbm, area), '|' ORDER BY list_rank) AS items
    FROM ({WEAK_DEVICES_SQL}) GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'overdue_tickets' AS report_name, csp_id, open_n AS total_n,
        string_agg(concat_ws(':', coalesce(age_days, 0), area), '|' ORDER BY list_rank) AS items
    FROM ({OVERDUE_TICKETS_SQL}) GROUP BY ALL
)
"""


def campaign_audiences(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Publish both campaign audiences, and return this month's added, kept and removed members."""
    output = OutputFolder.at(spark, output_dir)
    audiences.publish_audiences(Warehouse(spark, source_dir), output, as_of)
    return output.read(audiences.CHANGES)


CAMPAIGN_AUDIENCES_SQL = f"""
WITH members AS (
    SELECT DISTINCT ON (lower(csp_id), month_start) lower(csp_id) AS id,
        month_start = DATE '2024-01-01' AS is_now,
        if(track = 'A', 'optical-power', 'service-sla') AS campaign
    FROM ({TRACK_HISTORY_SQL}) WHERE month_start IN (DATE '2023-12-01', DATE '2024-01-01')
    ORDER BY csp_id DESC
)
SELECT campaign, id AS csp_id,
    CASE WHEN count(*) = 2 THEN 'keep' WHEN bool_or(is_now) THEN 'add' ELSE 'remove' END
        AS change_kind,
    if(bool_or(is_now), 'https://app.example/' || campaign || '/?cspId=' || id, NULL) AS link,
    EXISTS (
        SELECT 1 FROM enrollments e
        WHERE lower(trim(e.csp_id, ' ')) = id AND opt_in_date <= DATE '2024-01-30'
    ) AS enrolled
FROM members WHERE {sql.is_valid_id("id")} GROUP BY campaign, id
"""
