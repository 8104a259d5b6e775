from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fibregrade.llm import arrays, frames
from tests.support import physical_plan


@settings(deadline=None, database=None, max_examples=30)
@given(st.lists(st.integers(0, 3000), max_size=5))
def test_int_map_behaves_like_dict_across_resizes(batch_sizes):
    keys = np.random.default_rng(0).permutation(20_000) << 32
    int_map, offset = arrays.IntMap(default=-7), 0
    for size in batch_sizes:
        int_map.add(keys[offset : offset + size], np.arange(offset, offset + size))
        offset += size
    assert int_map.get(keys).tolist() == [*range(offset), *[-7] * (len(keys) - offset)]


def test_factorize_rows_is_exact_when_composite_keys_would_overflow():
    rows = np.random.default_rng(0).choice([0, 1, 2**31, 2**32 - 1], (3000, 5))
    codes = arrays.factorize_rows(*rows.T)
    assert codes.max() + 1 == len(set(map(tuple, rows)))
    assert (rows[arrays.representative_indices(codes)][codes] == rows).all()


def test_slices_cover_all_rows_without_splitting_any():
    texts = pa.array(["a", "b" * 3 * arrays.SLICE_BYTES, None, *[""] * 9000])
    chunks = list(arrays.slices(texts))
    assert [n for chunk in chunks for n in range(chunk.start, chunk.stop)] == list(
        range(len(texts))
    )
    assert chunks[1] == slice(1, 2) and len(chunks) == 5


def test_kernel_runs_once_and_preserves_columns_with_special_characters(spark):
    df = spark.range(3, numPartitions=1).select(
        "id", F.lit(1).alias("a.`b"), F.lit(2).alias("N")
    )
    doubled = frames.with_kernel_columns(
        df, lambda ids: [ids.to_numpy() * 2], "n long", F.col("id")
    )
    filtered = doubled.filter("n > 0")
    assert filtered.columns == ["id", "a.`b", "n"]
    assert physical_plan(filtered).count("ArrowEvalPython") == 1
    assert [tuple(row) for row in filtered.collect()] == [(1, 1, 2), (2, 1, 4)]


def test_only_small_dataframes_get_broadcast_hint(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 5)
    for count, expect_hint in [(5, True), (6, False)]:
        plan = (
            frames.broadcast_if_small(spark.range(count))
            ._jdf.queryExecution()
            .analyzed()
        )
        assert ("broadcast" in plan.toString()) == expect_hint


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    malformed = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert malformed.select(frames.sanitize_text("text")).first()[0] == "a\ufffdb"
