"""Build the snapshot (one nested record per provider) and its refresh metadata."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibregrade.functions.dates import business_time, timestamp_ntz_literal
from fibregrade.functions.records import (
    LIST_FIELDS,
    RECORD_KEYS,
    items_as_text,
    record_columns,
    sparse_record,
)
from fibregrade.functions.scores import round_binary
from fibregrade.operators.groups import deduplicate_provider_ids, collect_ordered_list
from fibregrade.rules import DEFAULT_RULES, TRACKS, Rules

RECORD_COLUMNS = ("csp_id", *RECORD_KEYS)
TRACK_COUNT_COLUMNS = {f"track_{track.lower()}": track for track in TRACKS}

# Rules published with each snapshot so that consumers do not have to hard-code them.
PUBLISHED_RULES = (
    "optical_window_days",
    "sla_tat_hours",
    "target_pct",
    "track_split_pct",
    "weak_dbm_floor",
    "weak_liveness_days",
)


def _measured(numerator: str, denominator: str) -> list[Column]:
    """Return the numerator and denominator columns, both null if the denominator is 0 or null."""
    return [
        F.when(F.col(denominator) != 0, F.col(name)).alias(name)
        for name in (numerator, denominator)
    ]


def build_provider_directory(provider_status: DataFrame) -> DataFrame:
    """Return each record's provider id, track and connection count without reading fact tables."""
    return deduplicate_provider_ids(
        provider_status.select("csp_id", "track", F.zeroifnull("conns").alias("conns"))
    )


def build_provider_records(inputs: DataFrame) -> DataFrame:
    """Build provider records without action lists, which scoring does not need.

    The `TRACK_COUNT_COLUMNS` count the id variants merged into each record, by track.
    """
    track_counts = [
        F.count_if(F.col("track") == t).alias(name)
        for name, t in TRACK_COUNT_COLUMNS.items()
    ]
    return deduplicate_provider_ids(inputs, *track_counts).select(
        "csp_id",
        "track",
        F.zeroifnull("conns").alias("conns"),
        *_measured("ok_pings", "all_pings"),
        *_measured("sla_ok", "sla_tot"),
        round_binary(F.col("op_month_start"), 1).alias("op0"),
        *TRACK_COUNT_COLUMNS,
    )


def merge_action_lists(
    records: DataFrame, weak_devices: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Nest both ranked lists into the records by published id, dropping unmatched lists."""
    for ranked, total_col, list_col in [
        (weak_devices, "weak_n", "worst"),
        (tickets.fillna({"age_days": 0}), "open_n", "tickets"),
    ]:
        lists = collect_ordered_list(
            ranked, ["csp_id", total_col], LIST_FIELDS[list_col], list_col
        )
        records = records.join(deduplicate_provider_ids(lists), "csp_id", "left")
    return records


def build_provider_snapshot(
    inputs: DataFrame, weak_devices: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Build one nested record per provider from the inputs, weak device and ticket reports."""
    return merge_action_lists(build_provider_records(inputs), weak_devices, tickets)


def records_to_entries(records: DataFrame) -> DataFrame:
    """Convert records to the (csp_id, record) pairs used in published documents."""
    return records.select("csp_id", sparse_record().alias("record"))


def entries_to_records(entries: DataFrame) -> DataFrame:
    """Convert the (csp_id, record) pairs of published documents back to records."""
    return entries.select("csp_id", *record_columns(F.col("record")))


def flatten_lists(records: DataFrame) -> DataFrame:
    """Format the nested lists as text for spreadsheets and snapshot comparisons."""
    return records.withColumns(
        {
            "worst": items_as_text(F.col("worst"), "device_id", "dbm", "area"),
            "tickets": items_as_text(F.col("tickets"), "age_days", "area"),
        }
    )


def sort_by_provider(df: DataFrame) -> DataFrame:
    """Sort rows for export by provider id (code point order, nulls last), then by list position."""
    position_cols = [name for name in ("list_rank", "item_no") if name in df.columns]
    return df.orderBy(F.asc_nulls_last("csp_id"), *position_cols)


def track_count_aggs() -> list[Column]:
    """Return aggregates counting ids per track. Every id variant counts, so they may exceed `csps`."""
    return [F.zeroifnull(F.sum(name)).alias(name) for name in TRACK_COUNT_COLUMNS]


def summarize_refresh(records: DataFrame) -> DataFrame:
    """Return a single row of record, track and action list counts."""
    return records.agg(
        F.count("*").alias("csps"),
        *track_count_aggs(),
        F.count("weak_n").alias("weak_lists"),
        F.count("open_n").alias("ticket_lists"),
    )


def snapshot_meta(
    records: DataFrame, now: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the refresh summary with the active rules and `now` in local time, to the minute."""
    if now.tzinfo is None:
        raise ValueError("the refresh time needs a time zone")
    now_utc = timestamp_ntz_literal(now.astimezone(timezone.utc).replace(tzinfo=None))
    # Avoid `date_format`: it uses the session time zone, where this hour may fall in a DST gap.
    local_minute = F.substring_index(
        business_time(now_utc, rules).cast("string"), ":", 2
    )
    return summarize_refresh(records).select(
        F.concat_ws(" ", local_minute, F.lit(rules.zone_label)).alias("generated_at"),
        "*",
        *[F.lit(getattr(rules, name)).alias(name) for name in PUBLISHED_RULES],
    )
