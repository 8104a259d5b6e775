"""Track service complaints that have breached the resolution SLA.

A late resolution only changes when a new version of the complaint arrives, so those breaches use
the ledger's buckets and are rewritten with them. Open complaints can breach as time passes, so they
are tracked separately and their breaches are recomputed whenever the clock advances.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fibregrade.functions.dates import hours, timestamp_ntz_literal, seconds_between
from fibregrade.jobs.ledgers import COMPLAINT_LEDGER, merge_versions
from fibregrade.operators.filters import (
    current_rows,
    filter_open_complaints,
    filter_service_complaints,
)
from fibregrade.rules import DEFAULT_RULES, Rules
from fibregrade.sources.outputs import Draft, OutputFolder, Release
from fibregrade.streaming.runner import publish_batches

BREACHES, WATCHED = "breaches", "watched"

_CLOCK = "breaches:clock"
_STILL_OPEN_BUCKET = -1


def _find_breaches(
    tickets: DataFrame, end_time: Column, status: str, bucket: Column
) -> DataFrame:
    due_at = F.col("due_at")
    return tickets.filter(end_time > due_at).select(
        "complaint_id",
        "csp_id",
        "due_at",
        F.lit(status).alias("status"),
        F.floor(seconds_between(due_at, end_time) / 60).alias("minutes_over"),
        bucket.alias("bucket"),
    )


def _set_clock(draft: Draft, now: datetime) -> None:
    overdue_df = _find_breaches(
        draft.read(WATCHED),
        timestamp_ntz_literal(now),
        "still_open",
        F.lit(_STILL_OPEN_BUCKET),
    )
    draft.replace_partitions(BREACHES, overdue_df, "bucket", {str(_STILL_OPEN_BUCKET)})
    draft.marks[_CLOCK] = now.isoformat()


def advance_clock(output: OutputFolder, now: datetime) -> None:
    """Recompute breaches for open complaints as of local time `now`. Call between stream runs."""
    with output.publish() as draft:
        _set_clock(draft, now)


def start(
    complaints: DataFrame,
    output: OutputFolder,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Add and retract breaches as versions arrive, using the latest `synced_at` as the clock."""

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        merge_result = merge_versions(draft, COMPLAINT_LEDGER, "complaint_id", batch)
        tickets_df = filter_service_complaints(
            current_rows(merge_result.after), rules
        ).withColumn("due_at", F.col("opened_at") + hours(rules.sla_tat_hours))
        late_df = _find_breaches(
            tickets_df, F.col("resolved_at"), "resolved_late", F.col("bucket")
        )
        draft.replace_partitions(BREACHES, late_df, "bucket", merge_result.buckets)
        open_df = filter_open_complaints(tickets_df).select(
            "complaint_id", "csp_id", "due_at", "bucket"
        )
        draft.replace_partitions(WATCHED, open_df, "bucket", merge_result.buckets)

        (max_synced_at,) = batch.agg(F.max("synced_at")).first()
        if max_synced_at is not None:
            previous_clock = draft.marks.get(_CLOCK, max_synced_at.isoformat())
            _set_clock(
                draft, max(max_synced_at, datetime.fromisoformat(previous_clock))
            )

    return publish_batches(complaints, output, BREACHES, process_batch, every)


def breaches(release: Release) -> DataFrame:
    """Return complaints that are currently overdue or were resolved late."""
    return release.read(BREACHES).drop("bucket")
