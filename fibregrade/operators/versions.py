"""Deduplication and point-in-time queries for versioned tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibregrade.operators.filters import current_rows, filter_service_complaints
from fibregrade.operators.groups import get_max_row_per_key
from fibregrade.rules import DEFAULT_RULES, Rules


def get_latest_versions(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate to the most recently synced row per key, regardless of `is_active`."""
    return get_max_row_per_key(df, keys, ["synced_at"])


def get_versions_as_of(df: DataFrame, keys: Sequence[str], as_of: date) -> DataFrame:
    """Return the state of a versioned table at the end of the `as_of` date.

    The stored `is_active` flag reflects today's state, so each key's latest version as of that
    date is marked active.
    """
    history = df.filter(F.col("synced_at") < as_of + timedelta(days=1)).drop(
        "is_active"
    )
    return get_latest_versions(history, *keys).withColumn("is_active", F.lit(True))


def get_latest_service_complaints(
    complaints: DataFrame, columns: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate to each complaint's latest active version, then filter to service complaints.

    The result contains only `complaint_id` and `columns`.
    """
    required_cols = ("complaint_id", "primary_class", "synced_at", *columns)
    latest = get_latest_versions(
        current_rows(complaints).select(*required_cols), "complaint_id"
    )
    return filter_service_complaints(latest, rules).select("complaint_id", *columns)


def get_connection_devices(connections: DataFrame) -> DataFrame:
    """Return the device ID from each connection's latest active version."""
    latest_device = F.max_by("device_id", "synced_at").alias("device_id")
    return current_rows(connections).groupBy("connection_id").agg(latest_device)
