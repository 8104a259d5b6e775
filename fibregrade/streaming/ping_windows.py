"""Each partner's in-range ratio over sliding windows, updated as pings arrive in any order.

Each micro-batch is deduplicated against the pings already counted for its dates. New pings are
pre-aggregated per partner and six-hour slot, so only these few partial aggregates are exploded
into windows and merged with the stored totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fibregrade.functions.dates import hour_start
from fibregrade.operators.signal import is_weak, mean_dbm
from fibregrade.rules import DEFAULT_RULES, Rules
from fibregrade.sources.outputs import Draft, OutputFolder, Release
from fibregrade.sources.scratch import cached
from fibregrade.streaming.intake import accepted_pings
from fibregrade.streaming.runner import publish_batches

WINDOWS = "windows"
COUNTED_PINGS = "counted_pings"
WINDOW_HOURS, SLIDE_HOURS = 24, 6

_PING_COLUMNS = ("partner_id", "device_id", "hour", "optical_avg")
_WINDOW_KEYS = ("partner_id", "window_start")


def _sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    measures = ("readings", "in_range", "sum_dbm")
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])


def _partial_window_aggregates(pings: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate accepted pings into partial sums, with one row per partner, slot and window."""
    hour = F.col("hour")
    level = F.col("optical_avg")
    slot = F.col("slot")
    ping_measures = pings.select(
        "partner_id",
        (hour - F.pmod(hour, F.lit(SLIDE_HOURS))).alias("slot"),
        F.lit(1).alias("readings"),
        (~is_weak(level, rules)).cast("int").alias("in_range"),
        level.alias("sum_dbm"),
    )
    window_starts = [
        hour_start(slot - offset) for offset in range(0, WINDOW_HOURS, SLIDE_HOURS)
    ]
    return (
        _sum_by_keys(ping_measures, "partner_id", "slot")
        .withColumn("window_start", F.explode(F.array(*window_starts)))
        .withColumn("start_date", F.col("window_start").cast("date"))
        .drop("slot")
    )


def start(
    pings: DataFrame,
    output: OutputFolder,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a stream that upserts every window a batch changes, so open windows are visible too."""

    def merge_partials(partials: DataFrame) -> DataFrame:
        return _sum_by_keys(partials, *_WINDOW_KEYS, "start_date")

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        new_pings = draft.append_missing(
            COUNTED_PINGS, batch, "date_ist", *batch.columns
        )
        with cached(_partial_window_aggregates(new_pings, rules)) as partials:
            draft.upsert(WINDOWS, partials, "start_date", _WINDOW_KEYS, merge_partials)

    accepted = accepted_pings(pings).select(*_PING_COLUMNS, "date_ist")
    return publish_batches(accepted, output, WINDOWS, process_batch, every)


def windows(release: Release) -> DataFrame:
    """Return the current totals for every window."""
    mean = mean_dbm().alias("mean_dbm")
    return release.read(WINDOWS).select(*_WINDOW_KEYS, "readings", "in_range", mean)
