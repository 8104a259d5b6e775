"""The three core refresh reports, plus user-defined SQL reports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from fibregrade.operators import device_lists, metrics, records, signal, ticket_lists
from fibregrade.plans import sql_terms as sql
from fibregrade.plans.areas import CONNECTION_AREAS_SQL, DEVICE_AREAS_SQL
from fibregrade.plans.period import BUSINESS_DATE, SETTLED_CYCLE
from fibregrade.rules import DEFAULT_RULES
from fibregrade.sources.reports import run_report
from fibregrade.sources.schemas import METRIC_SOURCES
from fibregrade.sources.warehouse import Warehouse

COMPLAINT_SUMMARY_PATH = resources.files(__package__) / "complaint_summary.sql"
COMPLAINT_SUMMARY_PARAMETERS = {
    "from_date": SETTLED_CYCLE.start,
    "to_date": SETTLED_CYCLE.end,
    "class": DEFAULT_RULES.service_class,
}


def provider_inputs(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Recompute each provider's track, optical counts and complaint counts from source tables."""
    return metrics.provider_inputs(
        *Warehouse(spark, source_dir).read(*METRIC_SOURCES), as_of
    )


# Each provider's latest active snapshot, with its monthly baseline and track.
PROVIDER_STATUS = f"""(
    SELECT *, {sql.track("op0")} AS track
    FROM (
        SELECT DISTINCT ON (csp_id) * FROM snapshots WHERE is_active
        ORDER BY snapshot_date DESC NULLS LAST, synced_at DESC
    ) LEFT JOIN (
        SELECT DISTINCT ON (csp_id) csp_id, optical_ok_rate AS op0 FROM snapshots
        WHERE is_active AND snapshot_date >= DATE '2024-01-01'
        ORDER BY snapshot_date, synced_at DESC
    ) USING (csp_id)
)"""

PROVIDER_INPUTS_SQL = f"""
SELECT p.csp_id, p.active_connection_count AS conns, pings.*,
    CASE WHEN tickets.n > 0 THEN tickets.on_time END AS sla_ok, nullif(tickets.n, 0) AS sla_tot,
    round(p.op0::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS op_month_start, p.track
FROM {PROVIDER_STATUS} p,
LATERAL (
    SELECT sum(optical_numerator)::BIGINT AS ok_pings, sum(optical_denominator)::BIGINT AS all_pings
    FROM telemetry t WHERE t.is_active AND t.csp_id = p.csp_id AND signal_date >= DATE '2024-01-15'
) pings,
LATERAL (
    SELECT count(*) AS n, count(*) FILTER (resolved_within_tat) AS on_time
    FROM {sql.SERVICE_ROWS} c
    WHERE c.csp_id = p.csp_id AND opened_at::DATE BETWEEN p.lookback_start AND p.lookback_end - 1
) tickets
"""


def scored_records(spark: SparkSession, source_dir: str, as_of: date) -> DataFrame:
    """Build snapshot records without device and ticket lists, which avoids scanning the pings."""
    return records.build_provider_records(provider_inputs(spark, source_dir, as_of))


SCORED_RECORDS = f"""(
    SELECT DISTINCT ON (lower(i.csp_id)) lower(i.csp_id) AS csp_id, track,
        coalesce(i.conns, 0) AS conns,
        if(i.all_pings <> 0, i.ok_pings, NULL) AS ok_pings, nullif(i.all_pings, 0) AS all_pings,
        sla_ok, sla_tot, printf('%.1f', op_month_start)::DOUBLE AS op0
    FROM ({PROVIDER_INPUTS_SQL}) i WHERE i.csp_id <> '' ORDER BY i.csp_id DESC
)"""


def weak_devices(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return each track A provider's three weakest live devices belonging to active customers."""
    warehouse = Warehouse(spark, source_dir)
    return device_lists.weak_devices(
        metrics.get_month_baseline(warehouse["snapshots"], as_of),
        warehouse["accounts"],
        signal.build_ping_measures(warehouse["device_pings"]),
        *warehouse.read("active_customers", "device_addresses"),
        as_of,
    )


def cohort_devices_sql(as_of: str = "2024-01-30", known: str = "true") -> str:
    """Build DuckDB SQL for track A devices in the optical window, from pings matching `known`."""
    return f"""(
        SELECT csp_id, device_id, avg(optical_avg) AS mean_dbm, max(date_ist) AS last_date,
            count(*) AS readings, count(*) FILTER (optical_avg < -25) AS bad_readings,
            last_date >= DATE '{as_of}' - 3 AS is_live,
            coalesce(device_id IN (SELECT device_id FROM active_customers), false) AS is_customer
        FROM {sql.READINGS}
        JOIN (SELECT DISTINCT csp_id, partner_id FROM accounts WHERE is_active) USING (partner_id)
        WHERE date_ist >= DATE '{as_of}' - 15 AND {known}
            AND csp_id IN (SELECT csp_id FROM {PROVIDER_STATUS} WHERE track = 'A')
        GROUP BY csp_id, device_id
    )"""


def listed_devices_sql(devices_sql: str, kept: str = "is_live AND is_customer") -> str:
    """Build DuckDB SQL for weak device lists from the `devices_sql` rows matching `kept`."""
    return f"""(
        SELECT csp_id,
            (row_number() OVER (provider ORDER BY mean_dbm, device_id))::INT AS list_rank,
            count(*) FILTER (mean_dbm < -25) OVER provider AS weak_n,
            device_id, round(mean_dbm)::INT AS dbm
        FROM {devices_sql} WHERE {kept}
        WINDOW provider AS (PARTITION BY csp_id)
        QUALIFY list_rank <= 3 AND dbm < -25
    )"""


WEAK_DEVICES_SQL = f"""
SELECT listed.*, coalesce(area, '') AS area
FROM {listed_devices_sql(cohort_devices_sql())} listed LEFT JOIN ({DEVICE_AREAS_SQL}) USING (device_id)
"""


def overdue_tickets(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return each track B provider's three oldest open service tickets and its backlog size."""
    warehouse = Warehouse(spark, source_dir)
    baseline_df = metrics.get_month_baseline(warehouse["snapshots"], as_of)
    return ticket_lists.overdue_tickets(
        baseline_df, *warehouse.read("complaints", "connections"), as_of
    )


# Open service tickets for track B providers.
COHORT_TICKETS = f"""(
    SELECT csp_id, complaint_id, connection_id,
        (DATE '2024-01-30' - opened_at::DATE)::INT AS age_days
    FROM {sql.SERVICE_ROWS}
    WHERE resolved_at IS NULL AND csp_id IN (SELECT csp_id FROM {PROVIDER_STATUS} WHERE track = 'B')
)"""

# Cohort tickets with their area. The join fans out to one row per current connection record.
TICKETS_WITH_AREA = f"""(
    SELECT tickets.*, coalesce(area, '') AS area
    FROM {COHORT_TICKETS} tickets LEFT JOIN (
        SELECT connection_id, area
        FROM connections JOIN ({CONNECTION_AREAS_SQL}) USING (connection_id, synced_at)
    ) USING (connection_id)
)"""

OVERDUE_TICKETS_SQL = f"""
SELECT csp_id,
    (row_number() OVER (provider ORDER BY age_days DESC NULLS LAST, complaint_id, area))::INT
        AS list_rank,
    count(*) OVER provider AS open_n, complaint_id, age_days, area
FROM {TICKETS_WITH_AREA}
WINDOW provider AS (PARTITION BY csp_id)
QUALIFY list_rank <= 3
"""


def sql_report(
    spark: SparkSession,
    source_dir: str,
    report_path: Traversable | str = COMPLAINT_SUMMARY_PATH,
    parameters: Mapping[str, object] = COMPLAINT_SUMMARY_PARAMETERS,
) -> DataFrame:
    """Run a SQL report file. Defaults to complaints per provider for the last completed cycle."""
    return run_report(Warehouse(spark, source_dir), report_path, parameters)


SQL_REPORT_SQL = f"""
SELECT csp_id, count(*) AS complaint_n, count(*) FILTER (resolved_within_tat) AS on_time_n,
    count(*) - count(resolved_at) AS open_n, count(DISTINCT connection_id) AS connection_n
FROM {sql.SERVICE_ROWS} WHERE opened_at::DATE BETWEEN DATE '2023-12-16' AND DATE '2024-01-15'
GROUP BY csp_id
"""
