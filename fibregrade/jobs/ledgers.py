"""Current-state tables maintained from change data capture (CDC) feeds.

A ledger stores the most recently synced version of each key. Deletes are retained as tombstones, so
deliveries can be replayed or arrive out of order, and a stale version never restores a deleted row.
"""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibregrade.functions.dates import month_start
from fibregrade.operators.combine import union_by_name
from fibregrade.operators.filters import current_rows, drop_null_rows
from fibregrade.operators.versions import get_latest_versions
from fibregrade.sources.outputs import Draft, OutputFolder, Release
from fibregrade.sources.scratch import cached

COMPLAINT_LEDGER = "complaint_ledger"
ROLLUP_LEDGER = "rollup_ledger"
DAILY_TOTALS = "daily_totals"

_OPTICAL_COUNTS = {"ok_pings": "optical_numerator", "all_pings": "optical_denominator"}
_PROVIDER_DAY_KEYS = ("csp_id", "signal_date")


class Layout(NamedTuple):
    """Partitioning scheme for a ledger's numeric ids, persisted when the ledger is created.

    Consecutive ids share a bucket, so a delivery of mostly recent ids rewrites few partitions. Set
    `ids_per_block` to roughly the range of new ids in one delivery. Blocks are assigned to buckets
    round-robin, so the partition count is fixed regardless of the id distribution.
    """

    ids_per_block: int = 4096
    buckets: int = 256

    def bucket(self, key_col: str) -> Column:
        offset = F.pmod(key_col, F.lit(self.ids_per_block * self.buckets))
        return (offset / self.ids_per_block).cast("int")


class MergeResult(NamedTuple):
    """The buckets rewritten by a merge, with their rows before and after it."""

    buckets: set[str]
    before: DataFrame
    after: DataFrame


def _get_or_create_layout(
    draft: Draft, ledger: str, requested: Layout | None
) -> Layout:
    if ledger in draft and f"{ledger}:buckets" not in draft.marks:
        raise ValueError(f"{ledger} has no stored layout; rebuild it in a new output")
    settings = (requested or Layout())._asdict().items()
    stored = Layout(
        *[draft.marks.setdefault(f"{ledger}:{name}", size) for name, size in settings]
    )
    if requested not in (None, stored):
        raise ValueError(
            f"{ledger} was created with {stored}; {requested} needs a new output"
        )
    return stored


def merge_versions(
    draft: Draft,
    ledger: str,
    key_col: str,
    versions: DataFrame,
    layout: Layout | None = None,
) -> MergeResult:
    """Upsert row versions into a ledger, rewriting only the affected buckets."""
    changes_df = versions.withColumn(
        "bucket", _get_or_create_layout(draft, ledger, layout).bucket(key_col)
    )
    previous_draft = replace(draft, tables=dict(draft.tables))
    buckets = draft.upsert(
        ledger,
        changes_df,
        "bucket",
        [key_col],
        lambda df: get_latest_versions(df, key_col),
    )
    return MergeResult(
        buckets,
        previous_draft.read_like(ledger, changes_df, buckets),
        draft.read(ledger, buckets),
    )


def merge_complaints(
    output: OutputFolder, versions: DataFrame, layout: Layout | None = None
) -> None:
    """Merge a delivery of complaint versions into the stored ledger."""
    with output.publish() as draft:
        merge_versions(draft, COMPLAINT_LEDGER, "complaint_id", versions, layout)


def complaint_ledger(release: Release) -> DataFrame:
    """Return the current version of each complaint, excluding deleted complaints."""
    return current_rows(release.read(COMPLAINT_LEDGER)).drop("is_active", "bucket")


def _to_signed_deltas(rollups_df: DataFrame, sign: int) -> DataFrame:
    """Convert rollups to deltas for the daily totals. A negative `sign` retracts them.

    Each measure also tracks its non-null count, to distinguish a sum of 0 from all-null input.
    """
    return drop_null_rows(current_rows(rollups_df), "csp_id", "signal_date").select(
        "csp_id",
        "signal_date",
        month_start(F.col("signal_date")).alias("month"),
        F.lit(sign).alias("rollups"),
        *[
            (sign * F.zeroifnull(source)).alias(name)
            for name, source in _OPTICAL_COUNTS.items()
        ],
        *[
            F.nvl2(source, F.lit(sign), F.lit(0)).alias(f"{name}_values")
            for name, source in _OPTICAL_COUNTS.items()
        ],
    )


def _aggregate_deltas(*contributions: DataFrame) -> DataFrame:
    """Sum deltas per provider and day, dropping rows where every measure nets to zero."""
    deltas_df = union_by_name(*contributions)
    group_keys = [*_PROVIDER_DAY_KEYS, "month"]
    measure_cols = [name for name in deltas_df.columns if name not in group_keys]
    totals_df = deltas_df.groupBy(*group_keys).agg(
        *[F.sum(name).alias(name) for name in measure_cols]
    )
    return totals_df.filter(F.greatest(*[F.col(name) != 0 for name in measure_cols]))


def merge_telemetry(
    output: OutputFolder, versions: DataFrame, layout: Layout | None = None
) -> None:
    """Merge a delivery of rollup versions and incrementally update the daily totals."""
    with output.publish() as draft:
        merge_result = merge_versions(
            draft, ROLLUP_LEDGER, "rollup_id", versions, layout
        )
        incoming_ids_df = versions.select("rollup_id").distinct()
        deltas_df = _aggregate_deltas(
            _to_signed_deltas(
                merge_result.before.join(incoming_ids_df, "rollup_id", "left_semi"), -1
            ),
            _to_signed_deltas(
                merge_result.after.join(incoming_ids_df, "rollup_id", "left_semi"), 1
            ),
        )
        with cached(deltas_df):
            draft.upsert(
                DAILY_TOTALS, deltas_df, "month", _PROVIDER_DAY_KEYS, _aggregate_deltas
            )


def daily_totals(release: Release) -> DataFrame:
    """Return the optical counts per provider and day, based on the current rollup versions."""
    return release.read(DAILY_TOTALS).select(
        "csp_id",
        "signal_date",
        "rollups",
        *[
            F.when(F.col(f"{name}_values") > 0, F.col(name)).alias(name)
            for name in _OPTICAL_COUNTS
        ],
    )
