"""Steps that derive each provider's track and counts from the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibregrade.functions import dates, scores
from fibregrade.operators import filters, metrics, records
from fibregrade.plans import sql_terms as sql
from fibregrade.plans.period import BUSINESS_DATE
from fibregrade.plans.reports import (
    PROVIDER_INPUTS_SQL,
    PROVIDER_STATUS,
    provider_inputs,
)
from fibregrade.rules import DEFAULT_RULES
from fibregrade.sources import reports
from fibregrade.sources.warehouse import Warehouse

COMPLAINTS_BY_CLASS = """
SELECT primary_class, count(*) AS complaint_n FROM complaints
WHERE is_active AND opened_at >= :since GROUP BY primary_class
"""
MONTH_START_PARAMETERS = {"since": BUSINESS_DATE.replace(day=1)}


def _read_current_rows(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return filters.current_rows(Warehouse(spark, source_dir)[table])


def scan_table(
    spark: SparkSession, source_dir: str, table: str = "snapshots"
) -> DataFrame:
    """Validate a source table against its declared schema and return it unchanged."""
    warehouse = Warehouse(spark, source_dir)
    warehouse.check(table)
    return warehouse[table]


SCAN_TABLE_SQL = "SELECT * FROM snapshots"


def run_sql(
    spark: SparkSession,
    source_dir: str,
    query: str = COMPLAINTS_BY_CLASS,
    parameters: Mapping[str, object] = MONTH_START_PARAMETERS,
) -> DataFrame:
    """Run a SQL query on the source tables. By default, count this month's complaints by class."""
    return reports.run_sql(Warehouse(spark, source_dir), query, parameters)


RUN_SQL_SQL = COMPLAINTS_BY_CLASS.replace(":since", "DATE '2024-01-01'")


def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select the columns of active snapshots that are used to derive tracks and records."""
    return filters.current_rows(Warehouse(spark, source_dir)["snapshots"]).select(
        "csp_id",
        "snapshot_date",
        F.col("active_connection_count").alias("conns"),
        "optical_ok_rate",
    )


PROJECT_COLUMNS_SQL = """
SELECT csp_id, snapshot_date, active_connection_count AS conns, optical_ok_rate
FROM snapshots WHERE is_active
"""


def current_rows(
    spark: SparkSession, source_dir: str, table: str = "telemetry"
) -> DataFrame:
    """Return the active rows of a versioned table."""
    return _read_current_rows(spark, source_dir, table)


CURRENT_ROWS_SQL = "SELECT * FROM telemetry WHERE is_active"


def since_month_start(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return the baseline candidates: active snapshots since the start of the month."""
    snapshots_df = _read_current_rows(spark, source_dir, "snapshots")
    return filters.filter_since_month_start(snapshots_df, "snapshot_date", as_of)


SINCE_MONTH_START_SQL = (
    "SELECT * FROM snapshots WHERE is_active AND snapshot_date >= DATE '2024-01-01'"
)


def month_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first snapshot date per provider and month, which may be after the 1st."""
    month = dates.month_start(F.col("snapshot_date")).alias("month_start")
    grouped = _read_current_rows(spark, source_dir, "snapshots").groupBy(
        "csp_id", month
    )
    return grouped.agg(F.min("snapshot_date").alias("first_snapshot"))


MONTH_START_SQL = """
SELECT csp_id, date_trunc('month', snapshot_date)::DATE AS month_start,
    min(snapshot_date) AS first_snapshot
FROM snapshots WHERE is_active GROUP BY ALL
"""


def trailing_days(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Filter active telemetry to the trailing optical window."""
    telemetry_df = _read_current_rows(spark, source_dir, "telemetry")
    return filters.filter_trailing_days(
        telemetry_df, "signal_date", DEFAULT_RULES.optical_window_days, as_of
    )


TRAILING_DAYS_SQL = f"{CURRENT_ROWS_SQL} AND signal_date >= DATE '2024-01-15'"


def shift_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the last business date on which each rollup is included in the optical score."""
    last_day = dates.shift_days(F.col("signal_date"), DEFAULT_RULES.optical_window_days)
    telemetry_df = _read_current_rows(spark, source_dir, "telemetry")
    return telemetry_df.select("rollup_id", "csp_id", last_day.alias("counts_until"))


SHIFT_DAYS_SQL = "SELECT rollup_id, csp_id, signal_date + 15 AS counts_until FROM telemetry WHERE is_active"


def service_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the active service complaints, which are eligible for the SLA score."""
    return filters.filter_service_complaints(
        _read_current_rows(spark, source_dir, "complaints")
    )


SERVICE_COMPLAINTS_SQL = f"SELECT * FROM {sql.SERVICE_ROWS}"


def latest_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each provider's latest snapshot, with its connection count and lookback window."""
    return metrics.get_latest_snapshot(Warehouse(spark, source_dir)["snapshots"])


LATEST_SNAPSHOT_SQL = f"""
SELECT csp_id, snapshot_date, lookback_start, lookback_end, active_connection_count AS conns,
    optical_ok_rate, tat_pass_rate
FROM {PROVIDER_STATUS}
"""


def month_baseline(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return the unrounded baseline for each provider with a snapshot this month."""
    snapshots_df = filters.drop_null_rows(
        Warehouse(spark, source_dir)["snapshots"], "csp_id"
    )
    return metrics.get_month_baseline(snapshots_df, as_of)


MONTH_BASELINE_SQL = f"""
SELECT csp_id, op0 FROM {PROVIDER_STATUS} WHERE csp_id IS NOT NULL AND snapshot_date >= DATE '2024-01-01'
"""


def round_metric(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Round each baseline to two decimals for the report, then to one for the published record."""
    reported = scores.round_metric(F.col("op0"), 2)
    return month_baseline(spark, source_dir, as_of).withColumns(
        {"reported": reported, "published": scores.round_binary(reported, 1)}
    )


ROUND_METRIC_SQL = f"""
SELECT *, round(op0::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS reported,
    printf('%.1f', reported)::DOUBLE AS published
FROM ({MONTH_BASELINE_SQL})
"""


def assign_track(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Assign each provider a track based on its baseline."""
    baselines_df = month_baseline(spark, source_dir, as_of)
    return baselines_df.withColumn("track", scores.assign_track(F.col("op0")))


ASSIGN_TRACK_SQL = f"SELECT *, {sql.track('op0')} AS track FROM ({MONTH_BASELINE_SQL})"


def track_cohort(
    spark: SparkSession, source_dir: str, track: str = "A", as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return the providers that receive the action items for `track`."""
    return metrics.get_track_cohort(month_baseline(spark, source_dir, as_of), track)


TRACK_COHORT_SQL = f"SELECT csp_id FROM {PROVIDER_STATUS} WHERE op0 < 75"


def optical_totals(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Aggregate optical counts per provider ID in telemetry, including IDs with no snapshot."""
    return metrics.aggregate_optical_counts(
        trailing_days(spark, source_dir, as_of), "csp_id"
    )


OPTICAL_TOTALS_SQL = f"""
SELECT csp_id, sum(optical_numerator)::BIGINT AS ok_pings,
    sum(optical_denominator)::BIGINT AS all_pings
FROM ({TRAILING_DAYS_SQL}) GROUP BY csp_id
"""


def sla_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate SLA counts per provider ID and opening date, as input to the lookback totals."""
    return metrics.aggregate_daily_sla(Warehouse(spark, source_dir)["complaints"])


SLA_TOTALS_SQL = f"""
SELECT csp_id, opened_at::DATE AS opened_on, count(*) FILTER (resolved_within_tat) AS sla_ok,
    count(*) AS sla_tot
FROM {sql.SERVICE_ROWS} GROUP BY ALL
"""


def _read_lookback_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_snapshot(spark, source_dir).select(
        "csp_id", "lookback_start", "lookback_end"
    )


def attach_metrics(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return each provider's lookback window with its optical and SLA counts."""
    fact_tables = Warehouse(spark, source_dir).read("telemetry", "complaints")
    return metrics.attach_metrics(
        _read_lookback_windows(spark, source_dir), *fact_tables, as_of
    )


ATTACH_METRICS_SQL = f"""
SELECT s.csp_id, lookback_start, lookback_end, sla_ok, sla_tot, ok_pings, all_pings
FROM {PROVIDER_STATUS} s JOIN ({PROVIDER_INPUTS_SQL}) i ON i.csp_id IS NOT DISTINCT FROM s.csp_id
"""


def lookback_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each provider's lookback window with the service complaint counts for that window."""
    complaints_df = Warehouse(spark, source_dir)["complaints"]
    return metrics.add_lookback_sla_counts(
        _read_lookback_windows(spark, source_dir), complaints_df
    )


LOOKBACK_COMPLAINTS_SQL = (
    f"SELECT * EXCLUDE (ok_pings, all_pings) FROM ({ATTACH_METRICS_SQL})"
)


def sort_by_provider(
    spark: SparkSession, source_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Return the provider inputs sorted by provider ID, matching the export order."""
    return records.sort_by_provider(provider_inputs(spark, source_dir, as_of))


SORT_BY_PROVIDER_SQL = (
    f"SELECT * FROM ({PROVIDER_INPUTS_SQL}) ORDER BY csp_id NULLS LAST"
)
