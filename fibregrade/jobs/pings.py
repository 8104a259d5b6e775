"""Incremental ingestion of the ping feed. A delivery rewrites only the affected date partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibregrade.functions.dates import month_start
from fibregrade.operators import signal
from fibregrade.operators.combine import union_by_name
from fibregrade.operators.groups import get_max_row_per_key
from fibregrade.rules import DEFAULT_RULES, Rules
from fibregrade.sources.outputs import Draft, OutputFolder, Release

READINGS = "readings"
QUARANTINE = "quarantine"
RECEIPTS = "receipts"
DEVICE_DAYS = "device_days"

REJECT_REASONS = ("missing_key", "bad_time", "no_reading")

_DEVICE_HOUR_KEYS = ("device_id", "date_ist", "hour_ist")


def reject_reason() -> Column:
    """Return the first of `REJECT_REASONS` that applies to a ping, or null if it is valid."""
    has_null_key = F.greatest(
        *[F.isnull(name) for name in ("partner_id", *_DEVICE_HOUR_KEYS)]
    )
    is_future_dated = F.col("date_ist") > F.col("loaded_at").cast("date")
    conditions = (
        has_null_key,
        ~signal.has_valid_hour() | is_future_dated,
        F.isnull("optical_avg"),
    )
    return F.coalesce(
        *[F.when(cond, reason) for cond, reason in zip(conditions, REJECT_REASONS)]
    )


def _deduplicate_hourly_readings(readings: DataFrame) -> DataFrame:
    """Keep the last loaded reading per device-hour, breaking ties by lowest level, then partner id."""
    precedence = ["loaded_at", -F.col("optical_avg"), F.bitwise_not("partner_id")]
    return get_max_row_per_key(readings, _DEVICE_HOUR_KEYS, precedence)


def ingest_delivery(
    output: OutputFolder, delivery_id: str, pings_df: DataFrame
) -> bool:
    """Upsert a delivery's valid pings and quarantine the rest. Return False if already ingested."""
    checked_df = pings_df.withColumn("reason", reject_reason())
    is_valid = F.col("reason").isNull()
    audit_df = checked_df.groupBy("date_ist").agg(
        F.count("*").alias("rows_read"), F.count_if(is_valid).alias("valid")
    )

    def write_delivery(draft: Draft) -> None:
        delivery_id_col = F.lit(delivery_id)
        metadata_cols = {
            "delivery_id": delivery_id_col,
            "month": month_start(F.col("loaded_at").cast("date")),
        }
        valid_df = checked_df.filter(is_valid).drop("reason")
        draft.upsert(
            READINGS,
            valid_df,
            "date_ist",
            _DEVICE_HOUR_KEYS,
            _deduplicate_hourly_readings,
        )
        draft.append(
            QUARANTINE, checked_df.filter(~is_valid).withColumns(metadata_cols), "month"
        )
        draft.append(RECEIPTS, audit_df.withColumn("delivery_id", delivery_id_col))

    return output.publish_delivery(f"{READINGS}:{delivery_id}", write_delivery)


def build_ingestion_report(release: Release) -> DataFrame:
    """Report the pings read, rejected, replaced and kept per date, across all deliveries."""
    kept_count = F.count("optical_avg")
    return (
        union_by_name(
            release.read(RECEIPTS).select("date_ist", "rows_read", "valid"),
            release.read(QUARANTINE).select("date_ist", "reason"),
            release.read(READINGS).select("date_ist", "optical_avg"),
        )
        .groupBy("date_ist")
        .agg(
            F.sum("rows_read").alias("rows_read"),
            *[
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in REJECT_REASONS
            ],
            (F.sum("valid") - kept_count).alias("replaced"),
            kept_count.alias("kept"),
            F.avg("optical_avg").alias("mean_dbm"),
        )
    )


def add_device_days(draft: Draft, tallies: DataFrame) -> None:
    """Add `signal.build_ping_measures` output to the daily aggregates without rereading old pings."""
    draft.upsert(
        DEVICE_DAYS, tallies, "date_ist", signal.DEVICE_DAY_KEYS, signal.add_tallies
    )


def upsert_device_days(
    output: OutputFolder,
    delivery_id: str,
    pings_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> bool:
    """Merge a delivery into the daily aggregates. Return False if it was already applied."""
    measures_df = signal.build_ping_measures(pings_df, rules)
    return output.publish_delivery(
        f"{DEVICE_DAYS}:{delivery_id}",
        lambda draft: add_device_days(draft, measures_df),
    )


def device_days(release: Release) -> DataFrame:
    """Return the daily metrics per device. The table stores sums because means are not additive."""
    return release.read(DEVICE_DAYS).select(
        *signal.DEVICE_DAY_KEYS,
        "pings",
        "readings",
        "in_range",
        signal.mean_dbm().alias("mean_dbm"),
        "min_dbm",
    )
