"""Check that operators that split large groups across tasks match their plain Spark equivalents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fibregrade.operators.combine import skew_safe_join
from fibregrade.operators.families import account_families
from fibregrade.operators.groups import top_k_per_group, top_k_with_total
from fibregrade.operators.ordered import (
    OrderedGroups,
    compute_exact_median,
    add_row_numbers,
)
from tests.support import physical_plan, collect_sorted, settings

ROW_COUNT = 3_000


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE coalescing so that small tables still exercise partition boundaries."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def skewed(spark):
    """Return skewed rows: half share one key, a sixth have a null key, and `rare` is mostly null."""
    id_col = F.col("id")
    return spark.range(ROW_COUNT, numPartitions=7).select(
        "id",
        F.when(id_col % 2 == 0, -1).when(id_col % 3 > 0, id_col % 101).alias("key"),
        F.pmod(F.xxhash64("id"), F.lit(400)).cast("double").alias("value"),
        F.when(id_col % 997 == 5, id_col).alias("rare"),
    )


def test_preceding_sums_and_last_values_span_partitions(skewed):
    order_by = [F.desc("value"), "id"]
    window = (
        Window.partitionBy("key")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.withColumns(
        {
            "total": F.zeroifnull(F.sum("id").over(window)),
            "seen": F.last("rare", True).over(window),
        }
    )
    groups = OrderedGroups.of(skewed, ["key"], order_by)
    result = groups.with_preceding(
        sums={"total": F.col("id")}, lasts={"seen": F.col("rare")}
    )
    assert collect_sorted(result.rows) == collect_sorted(expected)


def test_skewed_group_is_split_across_partitions(skewed):
    sliced_df = OrderedGroups.of(skewed, ["key"], ["id"]).sliced
    sizes_df = sliced_df.groupBy(sliced_df.columns[-1]).count()
    assert max(row["count"] for row in sizes_df.collect()) < ROW_COUNT / 4


def test_tied_rows_get_distinct_row_numbers(skewed):
    df = skewed.select("key", "value")
    expected = df.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("value"))
    )
    assert collect_sorted(
        add_row_numbers(df, ["key"], ["value"], "n")
    ) == collect_sorted(expected)


def test_median_is_exact_for_skewed_and_small_groups(skewed):
    non_null_df = skewed.filter(F.col("key").isNotNull())
    expected = non_null_df.groupBy("key").agg(F.median("value"))
    assert collect_sorted(
        compute_exact_median(non_null_df, ["key"], "value")
    ) == collect_sorted(expected)


def test_top_k_includes_full_group_total(skewed):
    weighted_df = skewed.withColumn("total", F.col("id") % 5)
    expected = top_k_per_group(
        weighted_df.withColumn("total", F.sum("total").over(Window.partitionBy("key"))),
        ["key"],
        ["value", "id"],
        3,
    )
    result = top_k_with_total(weighted_df, ["key"], ["value", "id"], 3, "total")
    assert collect_sorted(result) == collect_sorted(expected)


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in physical_plan(
        top_k_per_group(skewed, ["key"], ["id"], 3)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_optimization_applies_between_aggregations(spark, skewed, how):
    lookup_df = (
        skewed.filter(F.col("id") < 150).groupBy("key").agg(F.max("id").alias("latest"))
    )

    def aggregate_by_key(joined_df):
        return joined_df.groupBy("key").agg(
            F.count("*"), F.max(F.struct(*joined_df.columns))
        )

    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    facts_df = skewed.select("key", F.xxhash64("id").alias("payload"))
    with settings(spark, skew_join_conf):
        result = aggregate_by_key(skew_safe_join(facts_df, lookup_df, "key", how=how))
        rows = result.collect()
        assert "skew=true" in physical_plan(result)
    expected = aggregate_by_key(facts_df.join(lookup_df, "key", how))
    assert set(rows) == set(expected.collect())


def test_account_families_find_connected_components_in_chain_and_star_graphs(table):
    # Shuffle the synthetic IDs so that the minimum ID is not at the end of the chain.
    chain = [f"c{i:04d}" for i in range(300)]
    random.Random(7).shuffle(chain)
    edges = [
        (csp_id, partner_id)
        for n, csp_id in enumerate(chain)
        for partner_id in (n, n + 1)
    ]
    edges += [(f"H{i:04d}", 5_000) for i in range(200)]
    edges += [("alone1", None), ("alone2", None), (None, 0), (None, 5_000)]
    accounts_df = table("accounts", *[{"csp_id": c, "partner_id": p} for c, p in edges])

    families_df = (
        account_families(accounts_df)
        .groupBy("family_id", "providers", "partners")
        .count()
    )
    assert collect_sorted(families_df) == [
        ("alone1", 1, 0, 1),
        ("alone2", 1, 0, 1),
        ("c0000", 300, 301, 300),
        ("h0000", 200, 1, 200),
    ]
