"""Blocked pairwise matching for groups of any size, with bounded tasks and no materialized pairs.

Each group is split into blocks, and a tile is a pair of blocks or a block paired with itself. Each
task compares the members of one tile in memory and emits only a spanning forest of the matches.
Members of the group's largest component by weight are already connected, so their blocks are never
compared with each other. The cost for a huge component plus a few other members is thus linear.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibregrade.operators.combine import skew_safe_join

# Takes a tile and the row indices of its two sides, and returns a boolean matrix of matching pairs.
Comparison = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def find_skewed_groups(members: DataFrame, max_weight: int) -> DataFrame:
    """Return the groups whose weight, excluding their largest component, exceeds `max_weight`."""
    component_weights = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    group_weights = component_weights.groupBy("group").agg(
        (F.sum("weight") - F.max("weight")).alias("mixed")
    )
    return group_weights.filter(F.col("mixed") > max_weight).select("group")


def assign_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Add each member's `block` and the number of blocks it is compared with (`meets`).

    `members` has the columns `group`, `id`, `component` and `weight`. Single-component groups are
    dropped, and groups with identical members are deduplicated. The blocks of the largest component
    by weight come last, unless the whole group fits in one block.
    """
    id_hash = F.xxhash64("id")
    component_stats = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight"),
        F.sum(id_hash.cast("decimal(19)")).alias("signature"),
    )
    is_large = F.sum("weight") > block_weight
    main_weight = F.when(is_large, F.max("weight")).otherwise(0)
    layouts = component_stats.groupBy("group").agg(
        F.count("*").alias("components"),
        F.min("component").alias("first"),
        F.sum("signature").alias("signature"),
        F.when(is_large, F.max_by("component", F.struct("weight", "component"))).alias(
            "main"
        ),
        F.ceil(main_weight / block_weight).alias("main_blocks"),
        F.ceil((F.sum("weight") - main_weight) / block_weight).alias("mixed_blocks"),
    )
    multi_component_groups = (
        layouts.filter(F.col("components") > 1)
        .groupBy("first", "signature", "main", "main_blocks", "mixed_blocks")
        .agg(F.min("group").alias("group"))
    )

    in_main = F.col("component").eqNullSafe(F.col("main"))
    main_blocks = F.col("main_blocks")
    mixed_blocks = F.col("mixed_blocks")
    block = F.when(in_main, mixed_blocks + F.pmod(id_hash, main_blocks)).otherwise(
        F.pmod(id_hash, mixed_blocks)
    )
    num_paired_blocks = F.when(in_main, mixed_blocks).otherwise(
        mixed_blocks + main_blocks
    )
    joined = skew_safe_join(members, multi_component_groups, "group")
    return joined.select(
        *members.columns, block.alias("block"), num_paired_blocks.alias("meets")
    )


def _spanning_forest(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Link each id to the smallest id in its component, given edges as row indices into `ids`."""
    nodes, node_indices = np.unique(ids, return_inverse=True)
    parents = np.arange(len(nodes))
    src, dst = node_indices[src], node_indices[dst]
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        src, dst = parents[src], parents[dst]
    has_parent = nodes[parents] != nodes
    return pa.table({"node": nodes[has_parent], "parent": nodes[parents][has_parent]})


def connect_blocks(members: DataFrame, compare: Comparison) -> DataFrame:
    """Return edges (`node`, `parent`) spanning the cross-component matches found by `compare`."""

    def connect_tile(tile: pa.Table) -> pa.Table:
        ids, blocks, components = (
            tile[name].to_numpy() for name in ("id", "block", "component")
        )
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        cross_component = components[left, None] != components[right]
        left_idx, right_idx = np.nonzero(
            cross_component & compare(tile, left, right)
            if cross_component.any()
            else cross_component
        )
        return _spanning_forest(ids, left[left_idx], right[right_idx])

    replicated = members.withColumn(
        "met", F.explode(F.sequence(F.lit(0), F.col("meets") - 1))
    )
    tile_keys = {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
    tiles = (
        replicated.withColumns(tile_keys)
        .drop("met", "meets", "weight")
        .groupBy("group", "low", "high")
    )
    return tiles.applyInArrow(connect_tile, "node long, parent long").distinct()
