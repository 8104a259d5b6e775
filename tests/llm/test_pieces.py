"""Test token encoding, decoding and counting against the sentencepiece library."""

from __future__ import annotations

import inspect
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from fibregrade.llm import piece_codec, token_counts
from fibregrade.llm.piece_model import DEFAULT_MODEL, load_model
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, values_by_id

MODEL_FILE = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=str(MODEL_FILE))
ENCODER = piece_codec.Encoder(load_model())
DECODER = piece_codec.Decoder(load_model())
TRANSDUCER = token_counts.CountingTransducer(load_model())

PIECE_IDS = st.integers(0, 31_999) | st.integers(0, 300)
TEXTS = (
    st.text()
    | st.text(" \n\r▁ae=-*", max_size=300)
    | st.lists(PIECE_IDS.map(REFERENCE_TOKENIZER.id_to_piece), max_size=40).map("".join)
)


def assert_matches_sentencepiece(texts: list[str]) -> None:
    expected = REFERENCE_TOKENIZER.encode(texts)
    encoded = ENCODER(pa.array(texts))
    assert encoded.to_pylist() == expected
    assert DECODER(encoded).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) for ids in expected
    ]
    assert token_counts.count_tokens_per_text(TRANSDUCER, texts).tolist() == list(
        map(len, expected)
    )


@settings(deadline=None, database=None, max_examples=120)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_arbitrary_texts_match_sentencepiece(texts):
    assert_matches_sentencepiece(texts)


def test_source_code_and_prose_match_sentencepiece():
    assert_matches_sentencepiece(
        [inspect.getsource(random), generate_text(random.Random(0), 3000)]
    )


@pytest.mark.parametrize("unit", [" ", "a", "=", "ab", "the", "- ", "\r", "数据", "🧑"])
def test_repeated_patterns_with_cascading_merges_match_sentencepiece(unit):
    lengths = [*range(40), 126, 127, 128, 129, 511, 512, 513, 5000]
    assert_matches_sentencepiece(
        [prefix + unit * n + "x" for n in lengths for prefix in ("", "q")]
    )


def test_long_word_and_long_whitespace_run_match_sentencepiece():
    word = "".join(random.Random(0).choices("etaoinshr", k=20_000))
    assert_matches_sentencepiece([word, " " * 300_000])


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.lists(PIECE_IDS, max_size=12), min_size=1, max_size=5))
def test_decoding_arbitrary_ids_matches_sentencepiece(id_lists):
    decoded = DECODER(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [REFERENCE_TOKENIZER.decode(ids) for ids in id_lists]


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="piece ids"):
        DECODER(pa.array([[32_000]]))


def test_rejects_model_that_normalizes_text(tmp_path):
    model = sentencepiece_model_pb2.ModelProto.FromString(MODEL_FILE.read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "changed.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="spaces kept"):
        load_model(str(tmp_path / "changed.model"))


def test_counts_are_correct_after_repeated_transition_cache_resets():
    transducer = token_counts.CountingTransducer(load_model(), max_transitions=10)
    for seed in range(3):
        text = generate_text(random.Random(seed), 200)
        assert token_counts.count_tokens_per_text(transducer, [text]).tolist() == [
            len(REFERENCE_TOKENIZER.encode(text))
        ]


def test_handles_edge_cases_duplicates_and_column_name_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 500) * 400]
    rows = [*texts, {"doc_id": len(texts) - 1, "text": texts[-1]}]
    expected = REFERENCE_TOKENIZER.encode([text or "" for text in [*texts, texts[-1]]])
    colliding_columns = dict.fromkeys(
        ["token_ids", "decoded", "n_tokens"], F.lit("earlier")
    )
    docs_df = documents(spark, rows).withColumns(colliding_columns)

    round_trip_df = piece_codec.round_trip(docs_df).cache()
    assert values_by_id(round_trip_df, "token_ids") == expected
    assert values_by_id(round_trip_df, "decoded") == [
        REFERENCE_TOKENIZER.decode(ids) for ids in expected
    ]
    two_step_df = piece_codec.decode(piece_codec.encode(docs_df))
    assert values_by_id(two_step_df, "decoded") == values_by_id(
        round_trip_df, "decoded"
    )
    assert values_by_id(token_counts.count_tokens(docs_df), "n_tokens") == list(
        map(len, expected)
    )
    round_trip_df.unpersist()


def test_null_ids_decode_to_empty_string(spark):
    tokens_df = spark.createDataFrame(
        [(0, None), (1, [None, 264])], "doc_id int, token_ids array<int>"
    )
    assert values_by_id(piece_codec.decode(tokens_df.coalesce(1)), "decoded") == [
        "",
        "a",
    ]


@pytest.mark.parametrize(
    "operator", [piece_codec.round_trip, token_counts.count_tokens]
)
def test_handles_empty_input_and_all_null_row(spark, operator):
    assert operator(documents(spark, [])).collect() == []
    assert len(operator(documents(spark, [{"doc_id": None}])).collect()) == 1
