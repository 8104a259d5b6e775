"""Source ingestion and incremental table updates.

The incremental plans replay a stored feed in batches. In daily operation, each new batch is
passed directly to the underlying jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fibregrade.jobs import ledgers, load, pings
from fibregrade.plans.period import (
    PING_DELIVERY_CUTOFFS,
    PING_LOAD_CUTOFFS,
    VERSION_CUTOFFS,
)
from fibregrade.sources.feeds import split_into_batches
from fibregrade.sources.outputs import OutputFolder
from fibregrade.sources.warehouse import Warehouse


def source_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and load the eight refresh sources, and return a row count reconciliation."""
    warehouse = Warehouse(spark, source_dir)
    output = OutputFolder.at(spark, output_dir)
    load.load_sources(warehouse, output)
    return load.load_report(warehouse, output.current())


def _load_counts_sql(table: str, is_current: str, *required_columns: str) -> str:
    is_complete = " AND ".join(
        f"coalesce({column}::VARCHAR, '') <> ''" for column in required_columns
    )
    return f"""
    SELECT '{table}' AS source_table, count(*) AS rows_read,
        count(*) FILTER ({is_current} IS NOT TRUE) AS not_current,
        count(*) FILTER ({is_current} AND NOT ({is_complete})) AS rejected,
        count(*) FILTER ({is_current} AND {is_complete}) AS landed
    FROM {table}
    """


SOURCE_LOAD_SQL = "UNION ALL".join(
    [
        _load_counts_sql("snapshots", "is_active", "csp_id", "snapshot_date"),
        _load_counts_sql("telemetry", "is_active", "csp_id", "signal_date"),
        _load_counts_sql("complaints", "is_active", "csp_id", "primary_class"),
        _load_counts_sql("connections", "is_active", "connection_id"),
        _load_counts_sql("accounts", "is_active", "csp_id", "partner_id"),
        _load_counts_sql(
            "device_pings", "true", "partner_id", "device_id", "date_ist", "optical_avg"
        ),
        _load_counts_sql("active_customers", "true", "device_id"),
        _load_counts_sql("device_addresses", "true", "device_id", "address"),
    ]
)


def ping_landing(
    spark: SparkSession,
    source_dir: str,
    cutoffs: Sequence[date] = PING_DELIVERY_CUTOFFS,
) -> DataFrame:
    """Ingest valid pings, deduplicated by device and hour, and reconcile row counts by date."""
    output = OutputFolder.scratch(spark)
    batches = split_into_batches(Warehouse(spark, source_dir), "device_pings", cutoffs)
    for batch_index, batch_df in enumerate(batches):
        pings.ingest_delivery(output, f"history-{batch_index}", batch_df)
    return pings.build_ingestion_report(output.current())


PING_LANDING_SQL = """
WITH judged AS (
    SELECT *, CASE
        WHEN partner_id IS NULL OR device_id IS NULL OR date_ist IS NULL OR hour_ist IS NULL
            THEN 'missing_key'
        WHEN hour_ist NOT BETWEEN 0 AND 23 OR date_ist > loaded_at::DATE THEN 'bad_time'
        WHEN optical_avg IS NULL THEN 'no_reading'
    END AS flaw
    FROM device_pings
), fates AS (
    SELECT *, coalesce(flaw, if(row_number() OVER same_hour = 1, 'kept', 'replaced')) AS fate
    FROM judged
    WINDOW same_hour AS (
        PARTITION BY flaw, device_id, date_ist, hour_ist
        ORDER BY loaded_at DESC, optical_avg, partner_id
    )
)
SELECT date_ist, count(*) AS rows_read, count(*) FILTER (fate = 'missing_key') AS missing_key,
    count(*) FILTER (fate = 'bad_time') AS bad_time,
    count(*) FILTER (fate = 'no_reading') AS no_reading,
    count(*) FILTER (fate = 'replaced') AS replaced, count(*) FILTER (fate = 'kept') AS kept,
    avg(optical_avg) FILTER (fate = 'kept') AS mean_dbm
FROM fates GROUP BY date_ist
"""


def device_daily_upsert(
    spark: SparkSession, source_dir: str, cutoffs: Sequence[date] = PING_LOAD_CUTOFFS
) -> DataFrame:
    """Incrementally upsert daily signal metrics per device, including late-arriving pings."""
    output = OutputFolder.scratch(spark)
    batches = split_into_batches(Warehouse(spark, source_dir), "device_pings", cutoffs)
    for batch_index, batch_df in enumerate(batches):
        pings.upsert_device_days(output, f"history-{batch_index}", batch_df)
    return pings.device_days(output.current())


DEVICE_DAILY_UPSERT_SQL = """
SELECT partner_id, device_id, date_ist, count(*) AS pings, count(optical_avg) AS readings,
    count(*) FILTER (optical_avg >= -25) AS in_range, avg(optical_avg) AS mean_dbm,
    min(optical_avg) AS min_dbm
FROM device_pings WHERE partner_id IS NOT NULL AND device_id IS NOT NULL AND date_ist IS NOT NULL
GROUP BY ALL
"""


def complaint_ledger_merge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = VERSION_CUTOFFS,
) -> DataFrame:
    """Merge the complaint change feed into a ledger of each complaint's current state."""
    output = OutputFolder.at(spark, output_dir)
    for batch_df in split_into_batches(
        Warehouse(spark, source_dir), "complaints", cutoffs
    ):
        ledgers.merge_complaints(output, batch_df)
    return ledgers.complaint_ledger(output.current())


COMPLAINT_LEDGER_MERGE_SQL = """
SELECT * EXCLUDE (is_active)
FROM (SELECT DISTINCT ON (complaint_id) * FROM complaints ORDER BY synced_at DESC) WHERE is_active
"""


def telemetry_daily_merge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = VERSION_CUTOFFS,
) -> DataFrame:
    """Incrementally update daily optical counts, retracting corrected or deleted rollups."""
    output = OutputFolder.at(spark, output_dir)
    for batch_df in split_into_batches(
        Warehouse(spark, source_dir), "telemetry", cutoffs
    ):
        ledgers.merge_telemetry(output, batch_df)
    return ledgers.daily_totals(output.current())


TELEMETRY_DAILY_MERGE_SQL = """
SELECT csp_id, signal_date, count(*) AS rollups, sum(optical_numerator)::BIGINT AS ok_pings,
    sum(optical_denominator)::BIGINT AS all_pings
FROM (SELECT DISTINCT ON (rollup_id) * FROM telemetry ORDER BY synced_at DESC)
WHERE is_active AND csp_id IS NOT NULL AND signal_date IS NOT NULL
GROUP BY ALL
"""
