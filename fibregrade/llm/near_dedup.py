"""Cluster near-duplicates with HyperMinHash LSH, verifying matches on full shingle sets.

1. Sketch every text. Texts with identical word sequences are linked to their minimum id, which
   represents them in later steps. Sketches that agree on a band of registers share a bucket.
2. Compare each document with one leader: the most frequent minimum id across its buckets. This
   resolves most of a near-duplicate cluster with one comparison per member.
3. Compare sketches pairwise in buckets that still span multiple components. Documents whose
   estimated similarity allows a match form candidate groups, which are verified on full sets.

Documents that share only a passage can skew buckets without being near-duplicates. Skewed buckets
and candidate groups are therefore pruned first, using only shingle counts to drop members with too
much unique text.

Bucket and cluster sizes are not capped, and no task holds more than two blocks of a group (see
`tiles`). Every match is verified exactly. False negatives come only from the sketches, with a
probability of at most about `hyperminhash.MAX_FALSE_NEGATIVE_RATE` for a pair exactly at the
threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibregrade.llm import arrays, hyperminhash
from fibregrade.llm.frames import (
    broadcast_if_small,
    quoted_col,
    sanitize_text,
    with_kernel_columns,
)
from fibregrade.llm.shingles import Shingles
from fibregrade.llm.tiles import assign_blocks, connect_blocks, find_skewed_groups
from fibregrade.operators.combine import skew_safe_join, union_by_name
from fibregrade.operators.families import connected_components
from fibregrade.sources.scratch import materialize

BLOCK_ROWS = 512

# When sizing blocks, a long text counts as one row per this many bytes.
_ROW_BYTES = 2048
_PAIR_BATCH_SIZE = 8192
# Above roughly this many blocks, counting a group's shingles is cheaper than comparing its tiles.
_SKEW_THRESHOLD_BLOCKS = 4


def _decode_registers(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(
        len(sketches), -1
    )


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `min_percent`."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")
        hyperminhash.registers_per_band(self.threshold)

    @property
    def threshold(self) -> float:
        return self.min_percent / 100

    def sketch(self, texts: pa.Array) -> list:
        shingles = Shingles(texts.to_pylist(), self.shingle_words)
        registers = hyperminhash.sketch(shingles.texts, shingles.hashes(), len(texts))
        return [
            shingles.sizes,
            shingles.digests(),
            [row.tobytes() for row in registers],
        ]

    def shingle_hashes(self, texts: pa.Array) -> list[pa.Array]:
        shingles = Shingles(texts.to_pylist(), self.shingle_words)
        offsets = pa.array(arrays.lengths_to_offsets(shingles.sizes), pa.int32())
        return [pa.ListArray.from_arrays(offsets, shingles.hashes().view(np.int64))]

    def screen_pairs(
        self,
        sketches: pa.Array,
        sizes: pa.Array,
        other_sketches: pa.Array,
        other_sizes: pa.Array,
    ) -> list[np.ndarray]:
        pair_args = (
            _decode_registers(sketches),
            sizes.to_numpy(),
            _decode_registers(other_sketches),
            other_sizes.to_numpy(),
        )
        return [hyperminhash.is_candidate_pair(self.threshold, *pair_args)]

    def screen_tile(
        self, tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        registers = _decode_registers(tile["sketch"])
        sizes = tile["size"].to_numpy()
        right_args = registers[right], sizes[right]
        batch_rows = max(1, _PAIR_BATCH_SIZE // len(right))
        left_batches = (
            left[start : start + batch_rows, None]
            for start in range(0, len(left), batch_rows)
        )
        pair_args = (
            (registers[batch], sizes[batch], *right_args) for batch in left_batches
        )
        return np.concatenate(
            [
                hyperminhash.is_candidate_pair(self.threshold, *args)
                for args in pair_args
            ]
        )

    def confirm_pairs(self, texts: pa.Array, other_texts: pa.Array) -> list[np.ndarray]:
        shingles = Shingles(
            texts.to_pylist() + other_texts.to_pylist(), self.shingle_words
        )
        return [
            self._is_link(shingles.overlap_of_halves(), *np.split(shingles.sizes, 2))
        ]

    def confirm_tile(
        self, tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        shingles = Shingles(tile["text"].to_pylist(), self.shingle_words)
        sizes = shingles.sizes
        return self._is_link(
            shingles.overlaps(left, right), sizes[left, None], sizes[right]
        )

    def _is_link(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def _find_candidate_buckets(
    sketches: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return members of non-singleton LSH buckets: `group`, `id` and the minimum id as `leader`."""
    band_registers = hyperminhash.registers_per_band(similarity.threshold)
    band_bytes = band_registers * hyperminhash.REGISTER_BYTES
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("sketch", band * band_bytes + 1, band_bytes)
        )
        for band in range(hyperminhash.BUCKETS // band_registers)
    ]
    members = sketches.select("id", F.explode(F.array(*band_hashes)).alias("group"))
    buckets = members.groupBy("group").agg(
        F.min("id").alias("leader"), F.count("*").alias("size")
    )
    return skew_safe_join(
        members, buckets.filter(F.col("size") > 1).drop("size"), "group"
    )


def _join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Join `details` on both `id` and `leader`, prefixing the leader's columns with `leader_`."""
    leader_columns = [
        "leader" if name == "id" else f"leader_{name}" for name in details.columns
    ]
    return skew_safe_join(
        pairs.join(details, "id"), details.toDF(*leader_columns), "leader"
    )


def _find_leader_edges(
    buckets: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    non_leaders = buckets.filter(F.col("id") != F.col("leader"))
    pairs = non_leaders.groupBy("id").agg(
        F.mode("leader", deterministic=True).alias("leader")
    )
    inputs = map(F.col, ("sketch", "size", "leader_sketch", "leader_size"))
    screened = with_kernel_columns(
        _join_pair_details(pairs, sketches),
        similarity.screen_pairs,
        "possible boolean",
        *inputs,
    )
    candidates = _join_pair_details(
        screened.filter("possible").select("id", "leader"), texts
    )
    confirmed = with_kernel_columns(
        candidates,
        similarity.confirm_pairs,
        "linked boolean",
        F.col("text"),
        F.col("leader_text"),
    )
    return confirmed.filter("linked").select("id", "leader").toDF("node", "parent")


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = skew_safe_join(df, components.toDF("id", "component"), "id", how="left")
    return labelled.withColumn("component", F.coalesce("component", "id"))


def prune_skewed_groups(
    members: DataFrame, texts: DataFrame, similarity: JaccardSimilarity, max_weight: int
) -> DataFrame:
    """Drop members of skewed groups that cannot match another component in their group.

    A match requires `min_percent` of each text's shingles to occur in the other, so a text is
    pruned if fewer occur in all other components combined. Pruning never loses a match, because
    hash collisions only increase the count.
    """
    skewed_groups = broadcast_if_small(find_skewed_groups(members, max_weight))
    if skewed_groups.isEmpty():
        return members
    skewed_members, other_members = (
        members.join(skewed_groups, "group", how) for how in ("left_semi", "left_anti")
    )
    skewed_texts = skewed_members.select("id", "component").distinct().join(texts, "id")
    hashed = with_kernel_columns(
        skewed_texts, similarity.shingle_hashes, "hashes array<long>", F.col("text")
    )
    shingles = materialize(
        hashed.drop("text").withColumn("size", F.size("hashes"))
    ).select("id", "component", "size", F.explode("hashes").alias("hash"))

    spans_components = (F.min("component") < F.max("component")).alias("crosses")
    shared_hashes = broadcast_if_small(
        shingles.groupBy("hash").agg(spans_components).filter("crosses")
    )
    shared_counts = (
        skew_safe_join(shingles, shared_hashes, "hash", how="left_semi")
        .groupBy("id", "size")
        .count()
    )
    candidates = shared_counts.filter(
        100 * F.col("count") >= similarity.min_percent * F.col("size")
    )
    return materialize(
        union_by_name(other_members, skewed_members.join(candidates, "id", "left_semi"))
    )


def _find_near_duplicate_edges(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    block_rows: int,
) -> DataFrame:
    """Return edges whose connected components are the near-duplicate clusters of distinct texts."""
    buckets = materialize(_find_candidate_buckets(sketches, similarity))
    candidate_ids = broadcast_if_small(buckets.select("id").distinct())
    sketches = sketches.join(candidate_ids, "id", "left_semi")
    texts = materialize(texts.join(candidate_ids, "id", "left_semi").distinct())
    components = connected_components(
        _find_leader_edges(buckets, sketches, texts, similarity)
    )

    def prune_and_assign_blocks(members: DataFrame) -> DataFrame:
        pruned = prune_skewed_groups(
            members, texts, similarity, _SKEW_THRESHOLD_BLOCKS * block_rows
        )
        return assign_blocks(pruned, block_rows)

    members = _with_components(
        buckets.select("group", "id", F.lit(1).alias("weight")), components
    )
    unresolved = prune_and_assign_blocks(members).join(sketches, "id")
    candidate_groups = connected_components(
        connect_blocks(unresolved, similarity.screen_tile)
    )

    endpoints = F.explode(F.array("node", "parent")).alias("id")
    members = candidate_groups.select(
        F.col("parent").alias("group"), endpoints
    ).distinct()
    weight = F.ceil(F.octet_length("text") / _ROW_BYTES)
    members = (
        _with_components(members, components)
        .join(texts, "id")
        .withColumn("weight", weight)
    )
    return union_by_name(
        components,
        connect_blocks(
            prune_and_assign_blocks(materialize(members)), similarity.confirm_tile
        ),
    )


def near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `component_id` is the minimum integer id in the row's connected component, and `kept` is true if
    that is the row's own id. The similarity threshold is inclusive. A null, empty or blank text has
    no shingles and never matches. Rows that share an id are treated as one document, which can
    match through any of its texts. A row with a null id never matches: it has a null component and
    is kept. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(
        quoted_col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    schema = "size long, digest binary, sketch binary"
    sketches = with_kernel_columns(texts, similarity.sketch, schema, F.col("text"))
    sketches = materialize(sketches.drop("text"))

    eligible = sketches.filter(F.col("id").isNotNull() & (F.col("size") > 0))
    sketch_aggs = (F.any_value(name).alias(name) for name in ("size", "sketch"))
    representatives = materialize(
        eligible.groupBy("digest").agg(F.min("id").alias("id"), *sketch_aggs)
    )
    exact_edges = skew_safe_join(
        eligible.select("digest", F.col("id").alias("node")),
        representatives.select("digest", F.col("id").alias("parent")),
        "digest",
    ).filter(F.col("node") != F.col("parent"))

    near_edges = _find_near_duplicate_edges(
        representatives.drop("digest"), texts, similarity, block_rows
    )
    components = connected_components(
        union_by_name(exact_edges.drop("digest"), near_edges)
    )
    return _with_components(sketches.select("id", "size"), components).select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per cluster found by `near_duplicates`, with all columns unchanged.

    If several rows share the cluster's minimum id, one with the lexicographically greatest text is
    kept. All rows with a null id are kept.
    """
    clusters = near_duplicates(docs, similarity, id_column, text_column).dropna(
        subset="doc_id"
    )
    id_counts = clusters.groupBy(F.col("doc_id").alias("id"), "kept").count()
    duplicate_ids = broadcast_if_small(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )

    keyed_docs = docs.select(
        quoted_col(id_column).alias("id"), F.struct("*").alias("row")
    )
    text = F.coalesce(F.col("row")[text_column], F.lit(""))
    tied_docs = keyed_docs.join(duplicate_ids.filter("kept"), "id", "left_semi")
    deduplicated = tied_docs.groupBy("id").agg(F.max_by("row", text).alias("row"))
    return union_by_name(
        keyed_docs.join(duplicate_ids, "id", "left_anti"), deduplicated
    ).select("row.*")
