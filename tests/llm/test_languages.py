from __future__ import annotations

import random
from hashlib import shake_128

import numpy as np
import pytest
from pyspark.sql import functions as F

from fibregrade.llm.languages import (
    TextProfiler,
    identify_languages,
    train_language_model,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted

LABELLED_DOCUMENTS = [
    {
        "lang": "en",
        "text": "the weather is rather nice and they think that nothing will change",
    },
    {
        "lang": "de",
        "text": "das Wetter ist schön und sie denken nicht, dass sich etwas ändert",
    },
    {"lang": "ru", "text": "погода хорошая и они думают что ничего не изменится"},
]


def reference_profile(text: str, profiler: TextProfiler) -> np.ndarray:
    def encode(letter: str, position: int) -> np.ndarray:
        digest = shake_128(f"{profiler.seed}:{letter}".encode()).digest(
            profiler.dimensions // 8
        )
        bits = np.unpackbits(np.frombuffer(digest, np.uint8), bitorder="little")
        return np.roll(1 - 2 * bits.astype(int), 8 * position)

    words = "".join(letter if letter.isalpha() else " " for letter in text).split()
    letters = [letter.lower() for letter in f" {' '.join(words)} "]
    trigrams = {
        trigram
        for trigram in zip(letters, letters[1:], letters[2:])
        if trigram[1] != " "
    }
    trigram_vectors = (
        encode(a, 0) * encode(b, 1) * encode(c, 2) for a, b, c in trigrams
    )
    return sum(trigram_vectors, np.zeros(profiler.dimensions, int))


def test_profiles_and_bundles_match_reference_implementation():
    profiler = TextProfiler(dimensions=128, seed=3)
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        generate_text(random.Random(0), 5000),
    ]
    expected = np.array([reference_profile(text, profiler) for text in texts])
    assert (np.array(list(profiler.profiles(texts))) == expected).all()
    bundles = profiler.bundles(texts, np.arange(len(texts)) % 2)
    assert (bundles == [expected[0::2].sum(axis=0), expected[1::2].sum(axis=0)]).all()


def test_training_and_prediction_handle_edge_case_rows(spark):
    unusable = [
        {"text": "unlabelled"},
        {"lang": "xx", "text": None},
        {"lang": "yy", "text": "1"},
    ]
    model = train_language_model(
        documents(spark, LABELLED_DOCUMENTS + LABELLED_DOCUMENTS[:1] + unusable)
    )
    assert model.languages == ("de", "en", "ru")

    texts = [
        None,
        "",
        "12 + 3!",
        "1 " * 600_000 + "THEY THINK",
        "sich nicht",
        "они думают",
    ]
    docs = documents(spark, [*texts, *[{"doc_id": None, "text": "nothing"}] * 2])
    predicted = identify_languages(docs.withColumn("score", F.lit("x")), model)
    _, languages, scores = zip(
        *collect_sorted(predicted, "doc_id", "lang_pred", "score")
    )
    assert languages == ("und", "und", "und", "en", "de", "ru", "en", "en")
    assert scores[:3] == (0, 0, 0) and all(0 < score <= 1 for score in scores[3:])


def test_ties_resolve_to_first_language_in_sort_order(spark):
    docs = documents(
        spark, [{"lang": lang, "text": "same words"} for lang in ("b", "a")]
    )
    predicted = collect_sorted(
        identify_languages(docs, train_language_model(docs)), "lang_pred", "score"
    )
    assert predicted == [("a", pytest.approx(1))] * 2


def test_model_is_independent_of_partitioning(spark):
    docs = documents(spark, LABELLED_DOCUMENTS * 3)
    expected = train_language_model(docs.coalesce(1))
    actual = train_language_model(docs.repartition(3))
    assert (expected.prototypes == actual.prototypes).all()


def test_training_and_prediction_handle_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, []), model).collect() == []
    predicted = identify_languages(documents(spark, ["words"]), model)
    assert collect_sorted(predicted, "lang_pred", "score") == [("und", 0.0)]
