"""Alerts for devices whose signal stays out of range, debounced to prevent flapping.

Pings arrive out of order, so a late ping can raise, shift or cancel an alert. Each micro-batch
recomputes the alerts for the devices it contains, from each device's earliest hour in the batch.

This requires the device's signal levels from that hour onward, plus the few preceding levels that
may start a run. The recent levels table covers this for any hour since the *horizon*, its retention
cutoff. Older levels are stored in a second table, read only when a batch has data before it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fibregrade.functions.dates import HOURS_PER_DAY, hour_start
from fibregrade.operators.combine import union_by_name
from fibregrade.operators.signal import is_weak
from fibregrade.rules import DEFAULT_RULES, Rules
from fibregrade.sources.outputs import Draft, OutputFolder, Release
from fibregrade.sources.scratch import cached
from fibregrade.streaming.intake import MAX_DELAY_HOURS, accepted_pings
from fibregrade.streaming.runner import publish_batches

ALERTS = "alerts"
RECENT_LEVELS = "recent_levels"
OLDER_LEVELS = "older_levels"

# Number of consecutive levels on one side of the threshold needed to raise or clear an alert.
RUN_LENGTH = 3
# Releases between horizon updates, since each update sorts the recent levels of all devices.
RELEASES_PER_MOVE = 24
# Approximate maximum rows per task. Spark sizes tasks by compressed bytes, and levels compress so
# well that one task would sort or group many millions of rows, so repartition by row count.
LEVELS_PER_TASK = 1_000_000
# Minimum rows per task when increasing parallelism to use idle cores.
_LEAST_PER_TASK = 50_000
# Broadcast threshold for a batch's devices, including a per-device overhead.
BROADCAST_DEVICE_BYTES = 16 << 20
_DEVICE_OVERHEAD = 48

_HORIZON = "alerts:horizon"
_MOVED_IN = "alerts:moved_in"
_WEEK_HOURS = 7 * HOURS_PER_DAY
# Alerts are partitioned by the week they cleared. Active alerts use a sentinel that sorts last.
_STANDING = 2**31 - 1


def _week_index(hour: Column) -> Column:
    return F.floor(hour / _WEEK_HOURS).cast("int")


def _task_count(levels: DataFrame) -> int:
    row_count = levels.count()
    cores = levels.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(row_count / LEVELS_PER_TASK),
        min(cores, row_count // _LEAST_PER_TASK),
    )


def _min_hourly_levels(levels: DataFrame) -> DataFrame:
    """Return the minimum signal level per device and hour.

    Duplicates are rare, so map-side aggregation would only hold entire files in memory.
    """
    repartitioned_df = levels.repartition(_task_count(levels), "device_id", "hour")
    return repartitioned_df.groupBy("device_id", "hour").agg(F.min("dbm").alias("dbm"))


def _min_hourly_levels_sorted(levels: DataFrame) -> DataFrame:
    """Like `_min_hourly_levels`, for input partitioned by device. Later windows reuse the sort."""
    previous_hour = F.lag("hour").over(
        Window.partitionBy("device_id").orderBy("hour", "dbm")
    )
    flagged_df = levels.withColumn("repeats", previous_hour.eqNullSafe(F.col("hour")))
    return flagged_df.filter(~F.col("repeats")).drop("repeats")


def _filter_by_devices(
    levels: DataFrame, devices: DataFrame, device_bytes: int
) -> DataFrame:
    """Join levels to `devices`, partitioned by device. A broadcast avoids shuffling other rows."""
    num_tasks = _task_count(levels)
    if device_bytes <= BROADCAST_DEVICE_BYTES:
        return levels.join(F.broadcast(devices), "device_id").repartition(
            num_tasks, "device_id"
        )
    return levels.repartition(num_tasks, "device_id").join(
        devices.hint("shuffle_hash"), "device_id"
    )


def _classify_runs(levels: DataFrame, rules: Rules) -> DataFrame:
    """Return levels from `since` onward that complete a run, with `verdict` true for weak runs.

    Consecutive duplicate verdicts are dropped because they cannot raise or clear an alert.
    """
    window = Window.partitionBy("device_id").orderBy("hour")
    weak = is_weak(F.col("dbm"), rules)
    verdict = F.col("verdict")
    match_count = sum(
        (F.lag(weak, n).over(window) == weak).cast("int") for n in range(1, RUN_LENGTH)
    )
    return (
        _min_hourly_levels_sorted(levels)
        .withColumn("verdict", F.when(match_count == RUN_LENGTH - 1, weak))
        .filter(verdict.isNotNull() & (F.col("hour") >= F.col("since")))
        .withColumn("repeats", F.lag(verdict).over(window).eqNullSafe(verdict))
        .filter(~F.col("repeats"))
        .select("device_id", "hour", "dbm", "verdict")
    )


def _build_alerts(verdicts: DataFrame) -> DataFrame:
    """Build alert intervals, each from a weak verdict to the next healthy one."""
    window = Window.partitionBy("device_id").orderBy("hour")
    return (
        verdicts.withColumn(
            "turns", F.col("verdict") != F.lag("verdict", 1, False).over(window)
        )
        .filter("turns")
        .withColumn("cleared_hour", F.lead("hour").over(window))
        .filter("verdict")
        .select("device_id", "hour", "dbm", "cleared_hour")
        .withColumn(
            "week", F.coalesce(_week_index(F.col("cleared_hour")), F.lit(_STANDING))
        )
    )


def _recompute_alerts(
    draft: Draft, devices: DataFrame, device_bytes: int, min_since: int, rules: Rules
) -> None:
    """Recompute the alerts for each device in `devices` from its `since` hour onward."""
    since = F.col("since")
    horizon = draft.marks.get(_HORIZON, min_since)
    levels_df = draft.read(RECENT_LEVELS).withColumn("recent", F.lit(True))
    if min_since < horizon:
        older_df = draft.read(OLDER_LEVELS).drop("week")
        levels_df = union_by_name(
            levels_df, older_df.withColumn("recent", F.lit(False))
        )
    levels_df = _filter_by_devices(levels_df, devices, device_bytes).filter(
        F.col("recent") | (since < horizon)
    )
    verdicts_df = _classify_runs(levels_df, rules)

    weeks = {
        week
        for week in draft.partitions(ALERTS)
        if int(week) >= min_since // _WEEK_HOURS
    }
    existing_df = draft.read_like(ALERTS, _build_alerts(verdicts_df), weeks).join(
        devices, "device_id", "left"
    )
    is_affected = since.isNotNull() & (F.coalesce("cleared_hour", since) >= since)
    active_df = existing_df.filter(is_affected & (F.col("hour") < since))
    seed_df = active_df.select("device_id", "hour", "dbm", F.lit(True).alias("verdict"))
    updated_df = union_by_name(
        _build_alerts(union_by_name(verdicts_df, seed_df)),
        existing_df.filter(~is_affected).drop("since"),
    )
    draft.replace_partitions(ALERTS, updated_df, "week", weeks)


def _set_horizon(draft: Draft, horizon: int) -> None:
    window = Window.partitionBy("device_id").orderBy("hour")
    is_needed = F.lead("hour", RUN_LENGTH - 1, horizon).over(window) >= horizon
    recent_df = draft.read(RECENT_LEVELS)
    recent_df = _min_hourly_levels_sorted(
        recent_df.repartition(_task_count(recent_df), "device_id")
    )
    with cached(recent_df.withColumn("needed", is_needed)) as levels_df:
        older_df = levels_df.filter(~F.col("needed")).drop("needed")
        draft.append(
            OLDER_LEVELS,
            older_df.withColumn("week", _week_index(F.col("hour"))),
            "week",
        )
        draft.replace(RECENT_LEVELS, levels_df.filter("needed").drop("needed"))
    draft.marks.update({_HORIZON: horizon, _MOVED_IN: draft.number})


def start(
    pings: DataFrame,
    output: OutputFolder,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
    releases_per_move: int = RELEASES_PER_MOVE,
) -> StreamingQuery:
    """Start the alerts stream. Every accepted ping is applied, whichever batch it arrives in."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        new_df = draft.append(
            RECENT_LEVELS, _min_hourly_levels(batch), merge=_min_hourly_levels
        )
        # Caching gives Spark accurate size statistics for deciding whether to broadcast.
        with cached(
            new_df.groupBy("device_id").agg(F.min("hour").alias("since"))
        ) as devices_df:
            size_bytes = F.zeroifnull(
                F.sum(F.octet_length("device_id") + _DEVICE_OVERHEAD)
            )
            stats_df = devices_df.agg(F.min("since"), F.max("since"), size_bytes)
            min_since, max_since, device_bytes = stats_df.first()
            if min_since is None:
                min_since = _STANDING * _WEEK_HOURS
            _recompute_alerts(draft, devices_df, device_bytes, min_since, rules)
        should_advance = (
            draft.number - draft.marks.get(_MOVED_IN, 0) >= releases_per_move
        )
        if should_advance and max_since is not None:
            cutoff_hour = max_since - MAX_DELAY_HOURS
            _set_horizon(
                draft, max(cutoff_hour, draft.marks.get(_HORIZON, cutoff_hour))
            )

    levels_df = accepted_pings(pings).select(
        "device_id", "hour", F.col("optical_avg").alias("dbm")
    )
    return publish_batches(levels_df, output, ALERTS, process_batch, every)


def alerts(release: Release) -> DataFrame:
    """Return all alerts. `cleared_at` is null for active alerts."""
    return release.read(ALERTS).select(
        "device_id",
        hour_start(F.col("hour")).alias("raised_at"),
        F.col("dbm").alias("raised_dbm"),
        hour_start(F.col("cleared_hour")).alias("cleared_at"),
    )
