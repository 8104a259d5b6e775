"""Skew-safe running totals, forward fills, ranks and medians within groups.

A window function processes a whole group in one task. Here rows are range-partitioned by group and
sort keys instead, so a large group spans many partitions. Each partition is scanned independently
and then combined with the aggregates of the group's preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fibregrade.operators.combine import skew_safe_join
from fibregrade.operators.groups import SortKeys
from fibregrade.sources.scratch import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows range-partitioned by group and sort keys. Tied rows stay in the same partition."""

    sliced: DataFrame
    keys: Sequence[str]
    order: SortKeys

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: SortKeys
    ) -> OrderedGroups:
        """Range-partition `df` and materialize it to keep the sampled partition bounds stable."""
        partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
        return cls(materialize(partitioned), keys, order_by)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def with_preceding(
        self,
        sums: Mapping[str, Column] | None = None,
        lasts: Mapping[str, Column] | None = None,
    ) -> OrderedGroups:
        """Add aggregates over the group's preceding rows, excluding the current row.

        Each entry in `sums` adds a running total from 0. Each in `lasts` adds the last non-null value.
        """
        sums, lasts = sums or {}, lasts or {}
        partition_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            *self.order
        )
        with_local_aggs = self.sliced.withColumns(
            _preceding_row_aggs(partition_window, sums, lasts)
        )

        partition_aggs = (
            self.sliced.withColumn("_position", F.row_number().over(partition_window))
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(
                *[F.sum(value).alias(name) for name, value in sums.items()],
                *[
                    F.max_by(
                        value, F.when(value.isNotNull(), F.col("_position"))
                    ).alias(name)
                    for name, value in lasts.items()
                ],
            )
        )
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        prefix_exprs = _preceding_row_aggs(
            group_window, {n: F.col(n) for n in sums}, {n: F.col(n) for n in lasts}
        )
        prefix_aggs = (
            partition_aggs.withColumns(
                {**prefix_exprs, "_position": F.row_number().over(group_window)}
            )
            .filter(F.col("_position") > 1)
            .select(F.struct("*").alias("_carried"))
        )

        # Only a partition's first group can start in an earlier partition, so `prefix_aggs` has at
        # most one row per partition and is safe to broadcast at any data volume.
        prefix = F.col("_carried")
        join_condition = [
            F.col(key).eqNullSafe(prefix[key]) for key in (*self.keys, _SLICE_COLUMN)
        ]
        merged = with_local_aggs.join(
            F.broadcast(prefix_aggs), join_condition, "left"
        ).withColumns(
            {
                **{
                    name: F.zeroifnull(name) + F.zeroifnull(prefix[name])
                    for name in sums
                },
                **{name: F.coalesce(name, prefix[name]) for name in lasts},
            }
        )
        return replace(self, sliced=merged.drop("_carried"))


def _preceding_row_aggs(
    window: WindowSpec, sums: Mapping[str, Column], lasts: Mapping[str, Column]
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{name: F.sum(value).over(preceding_window) for name, value in sums.items()},
        **{
            name: F.last(value, ignorenulls=True).over(preceding_window)
            for name, value in lasts.items()
        },
    }


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: SortKeys, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    numbered = OrderedGroups.of(df, keys, order_by).with_preceding(
        sums={output_col: F.lit(1)}
    )
    return numbered.rows.withColumn(output_col, F.col(output_col) + 1)


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count rows `equal` to and `below` each non-null value per group, with the total as `group_n`."""
    grouped = df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col)
    ordered = OrderedGroups.of(
        grouped.agg(F.count("*").alias("equal")), keys, [value_col]
    )
    group_sizes = ordered.rows.groupBy(*keys).agg(F.sum("equal").alias("group_n"))
    return skew_safe_join(
        ordered.with_preceding(sums={"below": F.col("equal")}).rows, group_sizes, *keys
    )


def compute_median_from_ranks(
    ranks: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's exact `median` by averaging the middle values from `compute_value_ranks`."""
    count_below = F.col("below")
    group_size = F.col("group_n")
    middle_values = ranks.filter(
        (2 * count_below <= group_size)
        & (2 * (count_below + F.col("equal")) >= group_size)
    )
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))


def compute_exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact `median` per key from value counts in one scan, ignoring null keys and values."""
    return compute_median_from_ranks(
        compute_value_ranks(df, keys, value_col), keys, value_col
    )
