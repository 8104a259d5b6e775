"""Skew-safe deduplication and top-k selection that avoid shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fibregrade.functions.ids import normalize_id
from fibregrade.operators.filters import drop_blank_ids

SortKeys = Sequence[Column | str]


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortKeys
) -> DataFrame:
    """Return the row with the greatest `order_by` value for each key. Nulls sort lowest.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [column for column in df.columns if column not in keys]
    max_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    return df.groupBy(*keys).agg(max_row).select(*keys, "_winner.*")


def deduplicate_provider_ids(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per normalized provider id.

    Blank ids are dropped. If ids differ only by case, the entire row with the greatest raw id is kept.
    `extra_aggs` are computed over all rows that share the normalized id.
    """
    value_cols = [column for column in df.columns if column != "csp_id"]
    deduplicated = (
        drop_blank_ids(df)
        .groupBy(normalize_id(F.col("csp_id")).alias("_id"))
        .agg(F.max_by(F.struct(*value_cols), "csp_id").alias("_winner"), *extra_aggs)
    )
    return deduplicated.select(
        F.col("_id").alias("csp_id"), "_winner.*", *deduplicated.columns[2:]
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortKeys,
    k: int,
    rank: str = "list_rank",
) -> DataFrame:
    """Return the top `k` rows per group, numbered from 1, with no extra rows for ties.

    Spark limits each input partition to `k` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= k)


def top_k_with_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortKeys,
    k: int,
    total_col: str,
    rank: str = "list_rank",
) -> DataFrame:
    """Return the top `k` rows per group, with `total_col` summed over the whole group.

    A window sum alongside the rank would prevent limit pushdown and send the whole group to one task.
    Instead, rows are ranked and summed per input partition, and the partial top-k results are merged.
    The input is evaluated once, which a join to separately computed totals would not guarantee.
    """

    def take_top_k(
        input_df: DataFrame, partition_cols: Sequence[str], amount: Column
    ) -> DataFrame:
        rank_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        total_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_exprs = {
            rank: F.row_number().over(rank_window),
            total_col: F.sum(amount).over(total_window),
        }
        return input_df.withColumns(window_exprs).filter(F.col(rank) <= k)

    with_partition_id = df.withColumn("_share", F.spark_partition_id())
    partial_top_k = take_top_k(
        with_partition_id, [*keys, "_share"], F.col(total_col)
    ).drop("_share")
    return take_top_k(partial_top_k, keys, F.when(F.col(rank) == 1, F.col(total_col)))


def collect_ordered_list(
    ranked: DataFrame, keys: Sequence[str], fields: Sequence[str], output_col: str
) -> DataFrame:
    """Collect each group's rows into an array sorted by `list_rank`. Limit groups to a top k first."""
    sorted_items = F.array_sort(
        F.collect_list(F.struct("list_rank", F.struct(*fields).alias("item")))
    )
    return ranked.groupBy(*keys).agg(
        F.transform(sorted_items, lambda entry: entry["item"]).alias(output_col)
    )
