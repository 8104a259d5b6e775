"""Keep the published snapshot current as telemetry and pings arrive.

Streamed facts are merged into daily aggregates, so a refresh reads one row per device and day in
the window instead of the raw history. The other sources are read as of each micro-batch.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fibregrade.jobs.pings import DEVICE_DAYS, add_device_days
from fibregrade.jobs.refresh import build_snapshot, stage_snapshot
from fibregrade.operators import signal
from fibregrade.operators.combine import union_by_name
from fibregrade.operators.filters import (
    current_rows,
    drop_null_rows,
    filter_trailing_days,
)
from fibregrade.rules import DEFAULT_RULES, Rules
from fibregrade.sources.outputs import Draft, OutputFolder
from fibregrade.streaming.runner import publish_batches

PROVIDER_DAYS = "provider_days"

_OPTICAL_COUNTS = ("optical_numerator", "optical_denominator")


def _optical_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _OPTICAL_COUNTS]


def _update_daily_aggregates(
    draft: Draft, batch: DataFrame, as_of: date, rules: Rules
) -> None:
    """Merge a micro-batch of telemetry and pings into the daily aggregates.

    Each table aggregates its new facts together with its stored rows. Rescanning the batch for each
    table is cheaper than pre-aggregating and caching it.
    """
    days = rules.optical_window_days
    facts = filter_trailing_days(batch, "date_ist", days, as_of)
    add_device_days(
        draft, drop_null_rows(facts, "device_id").drop("csp_id", *_OPTICAL_COUNTS)
    )
    rollups = drop_null_rows(facts, "csp_id").select(
        "csp_id", F.col("date_ist").alias("signal_date"), *_OPTICAL_COUNTS
    )
    stored = filter_trailing_days(
        draft.read_like(PROVIDER_DAYS, rollups), "signal_date", days, as_of
    )
    merged = (
        union_by_name(stored, rollups)
        .groupBy("csp_id", "signal_date")
        .agg(*_optical_sums())
    )
    draft.replace(PROVIDER_DAYS, merged)


def start(
    telemetry: DataFrame,
    pings: DataFrame,
    tables: Mapping[str, DataFrame],
    output: OutputFolder,
    clock: Callable[[], datetime],
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Publish the snapshot, its metadata and the page documents after each micro-batch.

    `clock` supplies the timestamp and business date of each refresh. It must never move backwards,
    because facts older than the optical window are not ingested.
    """

    def refresh_snapshot(draft: Draft, batch: DataFrame) -> None:
        now = clock()
        as_of = rules.business_date(now)
        _update_daily_aggregates(draft, batch, as_of, rules)
        overrides = {
            "telemetry": draft.read(PROVIDER_DAYS).withColumn("is_active", F.lit(True))
        }
        snapshot = build_snapshot(
            ChainMap(overrides, tables), as_of, rules, draft.read(DEVICE_DAYS)
        )
        stage_snapshot(draft, snapshot, now, rules, documents=True)

    # Union both feeds into one stream so they share a checkpoint and batch ID.
    rollups = current_rows(telemetry).select(
        "csp_id", F.col("signal_date").alias("date_ist"), *_OPTICAL_COUNTS
    )
    facts = union_by_name(rollups, signal.build_ping_measures(pings, rules))
    # Filters inside foreachBatch are not pushed down to the file scan, so drop expired rows here.
    initial_as_of = rules.business_date(clock())
    facts = filter_trailing_days(
        facts, "date_ist", rules.optical_window_days, initial_as_of
    )
    return publish_batches(facts, output, "refresh", refresh_snapshot, every)
