"""Plans that replay stored feeds through the streaming jobs into a scratch output.

Each plan replays its feeds in several batches, restarting the job between batches, and
returns the final published output.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fibregrade.jobs.events import events
from fibregrade.operators.records import flatten_lists
from fibregrade.plans import sql_terms as sql
from fibregrade.plans.loads import COMPLAINT_LEDGER_MERGE_SQL
from fibregrade.plans.period import BUSINESS_DATE, REFRESH_TIME
from fibregrade.plans.snapshot import SNAPSHOT_REFRESH_SQL
from fibregrade.plans.views import OPENS, VIEW_EVENTS_SQL, event_names
from fibregrade.sources.outputs import OutputFolder
from fibregrade.sources.scratch import materialize
from fibregrade.sources.snapshots import RECORDS
from fibregrade.sources.warehouse import Warehouse
from fibregrade.streaming import (
    alerts,
    breaches,
    evidence,
    intake,
    liveness,
    ping_windows,
    snapshot,
    views,
    visits,
)
from fibregrade.streaming.runner import replay

_ACCEPTED_PINGS = f"""(
    SELECT DISTINCT partner_id, device_id, taken_at, optical_avg FROM {sql.TIMESTAMPED_READINGS}
    WHERE partner_id IS NOT NULL AND loaded_at BETWEEN taken_at AND taken_at + INTERVAL 72 HOURS
)"""


def refresh_stream(
    spark: SparkSession, source_dir: str, now: datetime = REFRESH_TIME
) -> DataFrame:
    """Refresh the published snapshot as telemetry and pings arrive."""
    tables = Warehouse(spark, source_dir)
    output = OutputFolder.scratch(spark)
    job = partial(snapshot.start, tables=tables, output=output, clock=lambda: now)
    replay(tables, ["telemetry", "device_pings"], job, any_order=True)
    return flatten_lists(output.read(RECORDS))


REFRESH_STREAM_SQL = SNAPSHOT_REFRESH_SQL


def view_event_stream(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Label page opens with their analytics event as they arrive."""
    tables = Warehouse(spark, source_dir)
    output = OutputFolder.scratch(spark)
    event_lookup = materialize(event_names(spark, source_dir, as_of))
    replay(
        tables, ["page_opens"], partial(views.start, names=event_lookup, output=output)
    )
    return events(output.current())


VIEW_EVENT_STREAM_SQL = VIEW_EVENTS_SQL


def ping_window_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each partner's in-range rate in sliding 24-hour windows, quarantining late pings."""
    tables = Warehouse(spark, source_dir)
    output = OutputFolder.scratch(spark)
    jobs = [
        partial(job, output=output)
        for job in (ping_windows.start, intake.start_quarantine)
    ]
    replay(tables, ["device_pings"], *jobs)
    return ping_windows.windows(output.current())


PING_WINDOW_STREAM_SQL = f"""
SELECT partner_id, window_start, count(*) AS readings,
    count(*) FILTER (optical_avg >= -25) AS in_range, avg(optical_avg) AS mean_dbm
FROM (
    SELECT *, taken_at - to_hours(hour(taken_at) % 6 + unnest([0, 6, 12, 18])) AS window_start
    FROM {_ACCEPTED_PINGS}
)
GROUP BY ALL
"""


def device_liveness_stream(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return each device's latest reading and liveness status from the ping stream."""
    tables = Warehouse(spark, source_dir)
    output = OutputFolder.scratch(spark)
    replay(tables, ["device_pings"], partial(liveness.start, output=output))
    return liveness.device_status(output.current(), as_of)


DEVICE_LIVENESS_STREAM_SQL = f"""
SELECT *, CASE WHEN last_date IS NULL THEN 'no_signal'
    WHEN last_date >= DATE '2024-01-27' THEN 'live' ELSE 'silent' END AS status
FROM (
    SELECT DISTINCT device_id FROM device_pings WHERE device_id IS NOT NULL AND date_ist IS NOT NULL
) LEFT JOIN (
    SELECT DISTINCT ON (device_id) device_id, partner_id, date_ist AS last_date,
        optical_avg AS last_dbm
    FROM {sql.READINGS}
    ORDER BY date_ist DESC, hour_ist DESC NULLS LAST, loaded_at DESC, optical_avg,
        partner_id NULLS LAST
) USING (device_id)
"""


def weak_alert_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raise an alert when a device stays out of range, and clear it when the device recovers."""
    tables = Warehouse(spark, source_dir)
    output = OutputFolder.scratch(spark)
    replay(tables, ["device_pings"], partial(alerts.start, output=output))
    return alerts.alerts(output.current())


WEAK_ALERT_STREAM_SQL = f"""
WITH triples AS (
    SELECT *, count(*) FILTER (dbm < -25) OVER last_three AS weak,
        count(*) FILTER (dbm >= -25) OVER last_three AS healthy
    FROM (SELECT device_id, taken_at, min(optical_avg) AS dbm FROM {_ACCEPTED_PINGS} GROUP BY ALL)
    WINDOW last_three AS (PARTITION BY device_id ORDER BY taken_at ROWS 2 PRECEDING)
)
SELECT w.device_id, min(w.taken_at) AS raised_at, arg_min(w.dbm, w.taken_at) AS raised_dbm,
    h.taken_at AS cleared_at
FROM (SELECT * FROM triples WHERE weak = 3) w
ASOF LEFT JOIN (SELECT * FROM triples WHERE healthy = 3) h
    ON h.device_id = w.device_id AND w.taken_at < h.taken_at
GROUP BY ALL
"""


def sla_breach_stream(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return service complaints that breached the resolution SLA by the end of `as_of`."""
    tables = Warehouse(spark, source_dir)
    output = OutputFolder.scratch(spark)
    replay(tables, ["complaints"], partial(breaches.start, output=output))
    breaches.advance_clock(
        output, datetime.combine(as_of + timedelta(days=1), time.min)
    )
    return breaches.breaches(output.current())


SLA_BREACH_STREAM_SQL = f"""
SELECT complaint_id, csp_id, due_at,
    if(resolved_at IS NULL, 'still_open', 'resolved_late') AS status,
    date_sub('minute', due_at, ended_at) AS minutes_over
FROM (
    SELECT *, opened_at + INTERVAL 4 HOURS AS due_at,
        coalesce(resolved_at, TIMESTAMP '2024-01-31') AS ended_at
    FROM ({COMPLAINT_LEDGER_MERGE_SQL})
)
WHERE primary_class = 'SERVICE_ISSUE' AND ended_at > due_at
"""


def visit_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessionize each provider's page opens into visits as they arrive."""
    tables = Warehouse(spark, source_dir)
    output = OutputFolder.scratch(spark)
    replay(tables, ["page_opens"], partial(visits.start, output=output))
    return visits.visits(output.current())


VISIT_STREAM_SQL = f"""
WITH paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY csp_id ORDER BY ts) AS pause
    FROM {OPENS} WHERE csp_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (PARTITION BY csp_id ORDER BY ts)
        AS visit
    FROM paused
)
SELECT csp_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS opens,
    count(*) FILTER (page = 'payout') AS payout_opens
FROM numbered GROUP BY csp_id, visit
"""


def weak_complaint_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join incoming service complaints to their connection's weak pings in the prior 24 hours."""
    tables = Warehouse(spark, source_dir)
    output = OutputFolder.scratch(spark)
    job = partial(evidence.start, connections=tables["connections"], output=output)
    replay(tables, ["complaints", "device_pings"], job)
    return evidence.matches(output.current())


WEAK_COMPLAINT_STREAM_SQL = f"""
SELECT DISTINCT complaint_id, device_id, taken_at AS reading_at
FROM complaints JOIN {sql.CONNECTION_DEVICES} USING (connection_id)
JOIN {_ACCEPTED_PINGS} USING (device_id)
WHERE primary_class = 'SERVICE_ISSUE' AND optical_avg < -25
    AND taken_at BETWEEN opened_at - INTERVAL 24 HOURS AND opened_at
"""
