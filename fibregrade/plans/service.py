"""Provider metrics for service complaint handling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fibregrade.operators import service
from fibregrade.plans import sql_terms as sql
from fibregrade.plans.period import BUSINESS_DATE, SETTLED_CYCLE
from fibregrade.sources.warehouse import Warehouse


def ticket_backlog(
    spark: SparkSession,
    source_dir: str,
    first: date = SETTLED_CYCLE.previous.start,
    last: date = BUSINESS_DATE,
) -> DataFrame:
    """Return each provider's end-of-day service ticket backlog, with opened and resolved counts."""
    return service.ticket_backlog(
        Warehouse(spark, source_dir)["complaints"], first, last
    )


TICKET_BACKLOG_SQL = f"""
WITH ticket_days AS (
    SELECT csp_id, opened_at::DATE AS opened, resolved_at::DATE AS resolved,
        unnest(range(DATE '2023-11-16', DATE '2024-01-31', INTERVAL 1 DAY))::DATE AS backlog_date
    FROM {sql.SERVICE_ROWS}
    WHERE csp_id IS NOT NULL AND opened_at IS NOT NULL AND (resolved_at < opened_at) IS NOT TRUE
), judged AS (
    SELECT *, opened <= backlog_date AND (resolved <= backlog_date) IS NOT TRUE AS is_open
    FROM ticket_days
)
SELECT csp_id, backlog_date, count(*) FILTER (opened = backlog_date) AS opened_n,
    count(*) FILTER (resolved = backlog_date) AS resolved_n, count(*) FILTER (is_open) AS open_n,
    (backlog_date - min(opened) FILTER (is_open))::INT AS oldest_age
FROM judged GROUP BY csp_id, backlog_date
"""


def repeat_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the 7-day repeat rate for tickets closed on time, to detect premature closures."""
    return service.repeat_complaints(Warehouse(spark, source_dir)["complaints"])


REPEAT_COMPLAINTS_SQL = f"""
WITH tickets AS (
    SELECT * FROM {sql.SERVICE_COMPLAINTS} WHERE connection_id IS NOT NULL AND opened_at IS NOT NULL
), closed AS (
    SELECT *, EXISTS (
        SELECT 1 FROM tickets o
        WHERE o.connection_id = t.connection_id AND o.complaint_id <> t.complaint_id
            AND o.opened_at > t.resolved_at AND o.opened_at <= t.resolved_at + INTERVAL 168 HOURS
    ) AS repeated
    FROM tickets t WHERE resolved_within_tat AND csp_id IS NOT NULL AND resolved_at IS NOT NULL
)
SELECT csp_id, count(*) AS closures, count(*) FILTER (repeated) AS came_back,
    came_back / closures * 100 AS back_pct,
    count(DISTINCT connection_id) FILTER (repeated) AS connection_n
FROM closed GROUP BY csp_id
"""


def complaint_signal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each service complaint to its connection's latest optical reading as of `opened_at`."""
    source_dfs = Warehouse(spark, source_dir).read(
        "complaints", "connections", "device_pings"
    )
    return service.complaint_signal(*source_dfs)


COMPLAINT_SIGNAL_SQL = f"""
SELECT DISTINCT ON (complaint_id) complaint_id, line.device_id, taken_at AS reading_at,
    optical_avg AS reading_dbm, optical_avg < -25 AS was_weak
FROM {sql.SERVICE_COMPLAINTS}
LEFT JOIN {sql.CONNECTION_DEVICES} line USING (connection_id)
LEFT JOIN {sql.TIMESTAMPED_READINGS} ping ON ping.device_id = line.device_id
    AND taken_at BETWEEN opened_at - INTERVAL 72 HOURS AND opened_at
ORDER BY taken_at DESC, optical_avg
"""


def resolution_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of resolution time per provider and billing cycle."""
    return service.estimate_resolution_quantiles(
        Warehouse(spark, source_dir)["complaints"]
    )
