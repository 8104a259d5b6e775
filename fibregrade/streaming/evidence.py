"""Join service complaints to out-of-range pings shortly before them, as evidence for technicians.

Either side may arrive first and complaints can be arbitrarily late, so a stream-stream join could
never evict pings from the state store. Instead, both sides are stored in tables partitioned by
week, and each micro-batch joins against only the relevant partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fibregrade.functions.dates import hour_start, hours
from fibregrade.operators.combine import skew_safe_join, union_by_name
from fibregrade.operators.filters import drop_null_rows, filter_service_complaints
from fibregrade.operators.signal import is_weak
from fibregrade.operators.versions import get_connection_devices
from fibregrade.rules import DEFAULT_RULES, Rules
from fibregrade.sources.outputs import Draft, OutputFolder, Release, partition_values
from fibregrade.sources.scratch import cached
from fibregrade.streaming.intake import accepted_pings
from fibregrade.streaming.runner import publish_batches

MATCHES = "matches"
WEAK_READINGS = "weak_readings"
ENQUIRIES = "enquiries"

LOOKBACK_HOURS = 24


def _with_week(df: DataFrame) -> DataFrame:
    return df.withColumn("week", F.trunc("date_ist", "week"))


def _build_evidence_lookups(tickets: DataFrame, connections: DataFrame) -> DataFrame:
    """Join each complaint to its device and emit one row per date in the lookback window."""
    opened_at = F.col("opened_at")
    dates = F.sequence(
        (opened_at - hours(LOOKBACK_HOURS)).cast("date"), opened_at.cast("date")
    )
    devices_df = drop_null_rows(get_connection_devices(connections), "device_id")
    joined_df = skew_safe_join(tickets, devices_df, "connection_id").drop(
        "connection_id"
    )
    return _with_week(joined_df.withColumn("date_ist", F.explode(dates)))


def _matches(lookups: DataFrame, readings: DataFrame) -> DataFrame:
    """Join lookups to readings in the lookback window. Each matches at most one per hour."""
    opened_at = F.col("opened_at")
    return (
        skew_safe_join(lookups, readings.drop("week"), "device_id", "date_ist")
        .filter(
            F.col("reading_at").between(opened_at - hours(LOOKBACK_HOURS), opened_at)
        )
        .select("complaint_id", "device_id", "reading_at", "week")
    )


def _match_evidence(draft: Draft, lookups: DataFrame, readings: DataFrame) -> None:
    """Match new readings against existing lookups, and new lookups against all readings."""
    existing_lookups_df = draft.read_like(
        ENQUIRIES, lookups, partition_values(readings, "week")
    )
    draft.append(ENQUIRIES, lookups, "week")
    draft.append_missing(WEAK_READINGS, readings, "week", "device_id", "reading_at")
    all_readings_df = draft.read(WEAK_READINGS, partition_values(lookups, "week"))
    matches_df = union_by_name(
        _matches(existing_lookups_df, readings), _matches(lookups, all_readings_df)
    )
    with cached(matches_df):
        draft.append_missing(MATCHES, matches_df, "week", *matches_df.columns)


def start(
    complaints: DataFrame,
    pings: DataFrame,
    connections: DataFrame,
    output: OutputFolder,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append each match once, as soon as both its complaint and its ping have arrived."""
    tickets_df = drop_null_rows(
        filter_service_complaints(complaints, rules), "connection_id", "opened_at"
    )
    tickets_df = tickets_df.select("complaint_id", "connection_id", "opened_at")
    readings_df = accepted_pings(
        pings.filter(is_weak(F.col("optical_avg"), rules))
    ).select("device_id", "date_ist", hour_start(F.col("hour")).alias("reading_at"))

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        with cached(batch.distinct()) as deduped_df:
            new_tickets_df = drop_null_rows(deduped_df, "complaint_id").select(
                *tickets_df.columns
            )
            new_readings_df = drop_null_rows(deduped_df, "reading_at").select(
                *readings_df.columns
            )
            with cached(
                _build_evidence_lookups(new_tickets_df, connections)
            ) as lookups_df:
                _match_evidence(draft, lookups_df, _with_week(new_readings_df))

    # Union both feeds into one stream so they share a checkpoint and batch ID.
    return publish_batches(
        union_by_name(tickets_df, readings_df), output, MATCHES, process_batch, every
    )


def matches(release: Release) -> DataFrame:
    """Return all matched pairs of complaints and weak readings."""
    return release.read(MATCHES).drop("week")
