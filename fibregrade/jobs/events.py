"""Maintain the analytics events table: one event per page open that displayed content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibregrade.functions.dates import timestamp_ntz_literal
from fibregrade.operators.campaigns import view_events
from fibregrade.sources.outputs import Draft, OutputFolder, Release

EVENTS = "events"

_ARRIVAL_TIME_COLUMN = "received_utc"


def append_events(draft: Draft, page_opens: DataFrame, names: DataFrame) -> None:
    """Append events for page opens that have none yet. Existing events are never updated.

    Duplicate opens share an arrival time, so deduplication only reads the batch's arrival range.
    """
    week = F.trunc(F.col(_ARRIVAL_TIME_COLUMN).cast("date"), "week")
    new_events = view_events(page_opens, names, _ARRIVAL_TIME_COLUMN).withColumn(
        "week", week
    )
    if EVENTS in draft:
        bounds = page_opens.groupBy(week.cast("string")).agg(
            F.min(_ARRIVAL_TIME_COLUMN), F.max(_ARRIVAL_TIME_COLUMN)
        )
        if rows := bounds.collect():
            weeks, min_times, max_times = zip(*rows)
            in_range = F.col(_ARRIVAL_TIME_COLUMN).between(
                timestamp_ntz_literal(min(min_times)),
                timestamp_ntz_literal(max(max_times)),
            )
            existing_events = draft.read(EVENTS, weeks).filter(in_range)
            new_events = new_events.join(existing_events, "open_id", "left_anti")
    draft.append(EVENTS, new_events, "week")


def emit_events(output: OutputFolder, page_opens: DataFrame, names: DataFrame) -> None:
    """Publish events for the given page opens. Idempotent: a rerun adds no duplicates."""
    with output.publish() as draft:
        append_events(draft, page_opens, names)


def events(release: Release) -> DataFrame:
    """Return all events emitted so far."""
    return release.read(EVENTS).drop(_ARRIVAL_TIME_COLUMN, "week")
