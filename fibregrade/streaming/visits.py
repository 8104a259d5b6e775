"""Incrementally sessionize each provider's page opens into visits.

A session window requires a watermark, which would drop late opens. Instead, new opens are merged
with overlapping or adjacent stored visits, so a late open can even merge two existing visits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fibregrade.functions.dates import minutes, time_slot
from fibregrade.operators.combine import union_by_name
from fibregrade.operators.filters import drop_null_rows
from fibregrade.operators.viewers import enrich_page_opens, is_scorecard
from fibregrade.sources.outputs import Draft, OutputFolder, Release, partition_values
from fibregrade.sources.scratch import cached
from fibregrade.streaming.runner import publish_batches

VISITS, COUNTED_OPENS = "visits", "counted_opens"

MAX_PAUSE_MINUTES = 30

_VISIT_COLUMNS = ("csp_id", "started_at", "ended_at", "opens", "payout_opens")


def _week_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "week")


def _aggregate_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    return (
        spans.groupBy("csp_id", group_key)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("opens").alias("opens"),
            F.sum("payout_opens").alias("payout_opens"),
        )
        .select(*_VISIT_COLUMNS)
    )


def _aggregate_bursts(opens: DataFrame) -> DataFrame:
    """Pre-aggregate opens into slots the length of the session gap, so no slot spans two visits."""
    spans = opens.select(
        "csp_id",
        F.col("ts").alias("started_at"),
        F.col("ts").alias("ended_at"),
        F.lit(1).alias("opens"),
        (~is_scorecard()).cast("int").alias("payout_opens"),
    )
    return _aggregate_spans(
        spans, time_slot(F.col("started_at"), MAX_PAUSE_MINUTES * 60)
    )


def _sessionize_spans(spans: DataFrame) -> DataFrame:
    """Merge visits and bursts that are separated by no more than the session gap.

    A provider has at most 48 of each per day, regardless of how many pages it opens.
    """
    window = Window.partitionBy("csp_id").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_visit = F.col("started_at") <= max_previous_end + minutes(MAX_PAUSE_MINUTES)
    with_visit_ids = spans.withColumn(
        "begins", F.when(is_same_visit, 0).otherwise(1)
    ).withColumn("visit", F.sum("begins").over(window))
    return _aggregate_spans(with_visit_ids, F.col("visit"))


def _explode_by_week(spans: DataFrame, margin_minutes: int = 0) -> DataFrame:
    """Return one row per span and week it overlaps, allowing `margin_minutes` on either side."""
    first = _week_start(F.col("started_at") - minutes(margin_minutes))
    last = _week_start(F.col("ended_at") + minutes(margin_minutes))
    return spans.withColumn(
        "week", F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAYS")))
    )


def _merge_bursts(draft: Draft, bursts: DataFrame) -> None:
    """Overwrite the weeks within a session gap of the bursts, and any their visits extend into.

    A visit is stored in every week partition it overlaps, so each partition is self-contained.
    """
    weeks = partition_values(_explode_by_week(bursts, MAX_PAUSE_MINUTES), "week")
    if VISITS in draft:
        weeks |= partition_values(_explode_by_week(draft.read(VISITS, weeks)), "week")
    stored = draft.read_like(VISITS, bursts, weeks).select(*_VISIT_COLUMNS).distinct()
    merged = _explode_by_week(_sessionize_spans(union_by_name(stored, bursts)))
    updated_visits = merged.filter(F.col("week").cast("string").isin(weeks))
    draft.replace_partitions(VISITS, updated_visits, "week")


def _process_batch(draft: Draft, page_opens: DataFrame) -> None:
    week = _week_start(F.col("ts")).alias("week")
    opens = drop_null_rows(enrich_page_opens(page_opens), "csp_id", "ts")
    opens = opens.select("open_id", "csp_id", "ts", "page", week)
    if COUNTED_OPENS in draft:
        counted_opens = draft.read(
            COUNTED_OPENS, partition_values(page_opens.select(week), "week")
        )
        opens = opens.join(counted_opens, "open_id", "left_anti")
    with cached(opens):
        draft.append(COUNTED_OPENS, opens.select("open_id", "week"), "week")
        _merge_bursts(draft, _aggregate_bursts(opens))


def start(
    page_opens: DataFrame, output: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates visits, counting each open once regardless of arrival order."""
    return publish_batches(page_opens, output, VISITS, _process_batch, every)


def visits(release: Release) -> DataFrame:
    """Return all visits, including those still in progress."""
    stored = release.read(VISITS)
    return stored.filter(F.col("week") == _week_start(F.col("started_at"))).select(
        *_VISIT_COLUMNS
    )
