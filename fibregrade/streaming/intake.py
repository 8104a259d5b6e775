"""Validate pings for the event-time streams and quarantine rejected rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fibregrade.functions.dates import hour_start, hours
from fibregrade.operators import signal
from fibregrade.sources.outputs import OutputFolder
from fibregrade.sources.schemas import SCHEMAS
from fibregrade.streaming.runner import start_stream

MAX_DELAY_HOURS = 72

REJECTED_TABLE = "refused_pings"


def _rejection_reason() -> Column:
    """Return the reason a ping is rejected, or null if it is valid.

    Lateness is based on the row's own ingestion time, so it is independent of batch boundaries.
    """
    has_nulls = F.greatest(*[F.isnull(name) for name in SCHEMAS["device_pings"].names])
    delay = F.col("loaded_at") - hour_start(signal.ping_hour())
    return (
        F.when(has_nulls, "incomplete")
        .when(~signal.has_valid_hour() | (delay < hours(0)), "bad_time")
        .when(delay > hours(MAX_DELAY_HOURS), "too_late")
    )


def accepted_pings(pings: DataFrame) -> DataFrame:
    """Return complete, on-time pings with an added `hour` index column."""
    return pings.filter(_rejection_reason().isNull()).withColumn(
        "hour", signal.ping_hour()
    )


def refused_pings(pings: DataFrame) -> DataFrame:
    """Return rejected pings with an added `reason` column."""
    return pings.withColumn("reason", _rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def quarantine_path(output: OutputFolder) -> str:
    """Return the path of the Parquet table that `start_quarantine` appends to."""
    return f"{output.path}/{REJECTED_TABLE}"


def start_quarantine(
    pings: DataFrame, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Stream rejected pings to the quarantine table for inspection."""
    writer = refused_pings(pings).writeStream.format("parquet")
    return start_stream(
        writer.option("path", quarantine_path(output)), output, REJECTED_TABLE, every
    )
