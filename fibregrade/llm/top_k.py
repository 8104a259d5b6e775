"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

Based on Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004). A score
is the sum of partial scores over `m` slices of the dimensions, so every block of rows holds `m`
local score lists per query.

1. Collect the top candidates of each local list. Their k-th best full score is a safe cutoff, as it
   is a lower bound on the global k-th best. Partial scores can be negative, so these candidates are
   scored in full.
2. Send the cutoff to every block, which selects the entries scoring at least `cutoff / m` in each
   of its lists. A row that reaches the cutoff must reach that threshold in at least one list.
3. Compute the full scores of the selected rows, and rank those that reach the cutoff.

All slices of a row are co-located in one task, so phase 3 shuffles no vectors. A task holds one
query block and one row block, and emits at most k entries per query regardless of ties.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fibregrade.llm.frames import broadcast_if_small, quoted_col
from fibregrade.sources.scratch import materialize

BLOCK_ROWS = 8192

_QUERY_BATCH_SIZE = 128
_ENTRY_COLUMNS = ("query_id", "id", "score")


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to floor(scale * x). Null and non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    return F.transform(vector, quantize_component)


class _Tile:
    """A query block paired with a row block, in the fastest dtype that keeps scores exact."""

    def __init__(self, queries: pa.Table, rows: pa.Table) -> None:
        self._query_ids = queries["id"].to_numpy()
        self._row_ids = rows["id"].to_numpy()
        vectors = pa.chunked_array(
            queries["vector"].chunks + rows["vector"].chunks
        ).combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )

        max_abs_value = max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        score_bound = max_abs_value**2 * matrix.shape[1]
        dtype = (
            np.float64
            if score_bound < 1 << 53
            else np.int64 if score_bound < 1 << 63 else object
        )
        self._queries, self._rows = np.split(matrix.astype(dtype), [len(queries)])

    def score_lists(self, slices: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, for each query, the rows' partial scores in each slice of the dimensions."""
        row_slices = np.array_split(self._rows, slices, axis=1)
        for start in range(0, len(self._queries), _QUERY_BATCH_SIZE):
            query_slices = np.array_split(
                self._queries[start : start + _QUERY_BATCH_SIZE], slices, axis=1
            )
            yield from zip(
                *(
                    query_slice @ row_slice.T
                    for query_slice, row_slice in zip(query_slices, row_slices)
                )
            )

    def resolve(
        self, query_idx: int, rows: np.ndarray, limit: int, cutoff: int | None
    ) -> np.ndarray:
        """Return the top entries among `rows` by full score, excluding the query's own row."""
        rows = rows[self._row_ids[rows] != self._query_ids[query_idx]]
        ids = self._row_ids[rows]
        scores = self._rows[rows] @ self._queries[query_idx]
        if cutoff is not None:
            ids = ids[scores >= cutoff]
            scores = scores[scores >= cutoff]
        top_idx = np.lexsort((ids, -scores))[:limit]
        query_ids = np.full(len(top_idx), self._query_ids[query_idx])
        return np.array([query_ids, ids[top_idx], scores[top_idx].astype(np.int64)])


def _entries_to_table(entries: list[np.ndarray]) -> pa.Table:
    columns = np.concatenate([np.zeros((3, 0), np.int64), *entries], axis=1)
    return pa.table(dict(zip(_ENTRY_COLUMNS, columns)))


def _get_top_local_candidates(
    queries: pa.Table, rows: pa.Table, k: int, slices: int, quota: int
) -> pa.Table:
    """Run phase 1: return each query's best `quota` rows among the top k of each local list."""
    tile, entries = _Tile(queries, rows), []
    top_k_start = max(0, len(rows) - k)
    for query_idx, partial_scores in enumerate(tile.score_lists(slices)):
        candidates = np.unique(
            [
                scores.argpartition(top_k_start)[top_k_start:]
                for scores in partial_scores
            ]
        )
        entries.append(tile.resolve(query_idx, candidates, quota, cutoff=None))
    return _entries_to_table(entries)


def _get_candidates_above_cutoff(
    queries: pa.Table, rows: pa.Table, k: int, slices: int
) -> pa.Table:
    """Run phases 2 and 3: return each query's top k rows that reach its cutoff.

    A query with fewer than k phase 1 candidates has no cutoff, so every row is scored.
    """
    tile, entries = _Tile(queries, rows), []
    cutoffs = queries["cutoff"].to_pylist()
    for query_idx, (cutoff, partial_scores) in enumerate(
        zip(cutoffs, tile.score_lists(slices))
    ):
        threshold = -np.inf if cutoff is None else -(-cutoff // slices)
        candidates = np.flatnonzero(
            np.any([scores >= threshold for scores in partial_scores], axis=0)
        )
        entries.append(tile.resolve(query_idx, candidates, k, cutoff))
    return _entries_to_table(entries)


def _prepare_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = vectors.select(
        quoted_col(id_column).cast("long").alias("id"),
        quoted_col(vector_column).cast("array<long>").alias("vector"),
    )
    valid_rows = rows.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return materialize(valid_rows.groupBy("id").agg(F.max("vector").alias("vector")))


def top_k_search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    slices: int = 2,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top k inner products as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs hold integer ids and integer vectors, such as those from `quantize`. Ties are broken
    by the smaller id, and the row with the query's own id is excluded. If there are fewer than k
    candidates, all are returned, so empty input gives empty output.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are zero-padded, and other columns are ignored. A score that
    overflows 64 bits raises an error instead of wrapping around.
    """
    if min(k, slices, block_rows) < 1:
        raise ValueError("k, slices and block_rows must be positive")
    query_vectors, row_vectors = (
        _prepare_vectors(df, id_column, vector_column) for df in (queries, vectors)
    )
    num_query_blocks, num_row_blocks = (
        max(1, ceil(df.count() / block_rows)) for df in (query_vectors, row_vectors)
    )

    def rank_candidates(
        query_df: DataFrame, kernel: Callable[[pa.Table, pa.Table], pa.Table]
    ) -> DataFrame:
        tile_keys = ("query_block", "row_block")
        left = _replicate_across_blocks(
            query_df, "query_block", num_query_blocks, "row_block", num_row_blocks
        ).groupBy(*tile_keys)
        right = _replicate_across_blocks(
            row_vectors, "row_block", num_row_blocks, "query_block", num_query_blocks
        ).groupBy(*tile_keys)
        entries = left.cogroup(right).applyInArrow(
            lambda query_block, row_block: (
                kernel(query_block, row_block)
                if len(row_block)
                else _entries_to_table([])
            ),
            ", ".join(f"{name} long" for name in _ENTRY_COLUMNS),
        )
        window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return entries.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= k
        )

    # Rows are hash-partitioned, so twice a block's share of k gives a cutoff close to the true one.
    quota = min(k, ceil(2 * k / num_row_blocks))
    candidates = rank_candidates(
        query_vectors,
        partial(_get_top_local_candidates, k=k, slices=slices, quota=quota),
    )
    cutoffs = (
        candidates.filter(F.col("rank") == k)
        .select("query_id", "score")
        .toDF("id", "cutoff")
    )
    queries_with_cutoff = query_vectors.join(broadcast_if_small(cutoffs), "id", "left")
    top_matches = rank_candidates(
        queries_with_cutoff, partial(_get_candidates_above_cutoff, k=k, slices=slices)
    )
    return top_matches.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def _replicate_across_blocks(
    df: DataFrame,
    block_column: str,
    num_blocks: int,
    other_block_column: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each row into a block, and replicate it for every block of the other side."""
    bucketed = df.withColumn(
        block_column, F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")
    )
    return bucketed.withColumn(
        other_block_column, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
    )
