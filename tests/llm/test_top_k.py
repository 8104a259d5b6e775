from __future__ import annotations

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fibregrade.llm.top_k import quantize, top_k_search
from tests.support import evaluate, collect_sorted


def table(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.int64())})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def brute_force_top_k(queries, candidates, k):
    result = []
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in candidates
            if vec_id != query_id
        ]
        top_scores = sorted(scores, key=lambda entry: (-entry[0], entry[1]))[:k]
        result += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_scores, 1)
        ]
    return sorted(result)


@pytest.mark.parametrize(
    ("largest", "slices", "block_rows"),
    [(1, 2, 7), (30, 3, 64), (30, 1, 1000), (10**9, 9, 50)],
)
def test_matches_brute_force_with_ties_and_heavily_duplicated_vector(
    spark, largest, slices, block_rows
):
    rng = random.Random(largest)
    vectors = [[rng.randint(-largest, largest) for _ in range(7)] for _ in range(150)]
    rows = [
        (n - 20, vectors[0] if n % 3 == 0 else vector)
        for n, vector in enumerate(vectors)
    ]
    input_dfs = table(spark, rows[::10]), table(spark, rows)
    result_df = top_k_search(*input_dfs, 5, slices=slices, block_rows=block_rows)
    assert collect_sorted(result_df) == brute_force_top_k(rows[::10], rows, 5)


def test_handles_nulls_duplicate_ids_and_fewer_candidates_than_k(spark):
    valid_rows = [(1, [1, 2]), (2, [-3, -4, 9]), (3, []), (4, [5, 0])]
    edge_case_rows = [
        (None, [9, 9]),
        (5, None),
        (6, [9, None]),
        (1, [1, 2]),
        (4, [0, 9]),
    ]
    vectors_df = table(spark, valid_rows + edge_case_rows).withColumns(
        {"score": F.lit("x"), "id": F.lit("y")}
    )
    assert collect_sorted(
        top_k_search(vectors_df, vectors_df, 10)
    ) == brute_force_top_k(valid_rows, valid_rows, 10)


def test_scores_stay_exact_beyond_double_precision(spark):
    queries = [(0, [1, 1])]
    candidates = [(1, [2**60, 0]), (2, [2**60, 1]), (3, [0, 0])]
    result_df = top_k_search(table(spark, queries), table(spark, candidates), 1)
    assert collect_sorted(result_df) == [(0, 1, 2, 2**60 + 1)]


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert (
        top_k_search(vectors_df, empty_df, 3).collect()
        == top_k_search(empty_df, vectors_df, 3).collect()
        == []
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vectors = [[0.5, -0.001, 0.015625], [math.nan, math.inf, -math.inf, None], None]
    quantized = evaluate(spark, quantize(F.col("v"), 64), "v array<float>", vectors)
    assert quantized == [[32, -1, 1], [None] * 4, None]
