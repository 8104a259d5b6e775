from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fibregrade.llm import quality
from fibregrade.llm.text_signals import SIGNALS, with_signals
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    values_by_id,
    split_words,
)
from tests.support import evaluate, collect_sorted

MAIN_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_signals(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_low_quality_texts(rng: random.Random) -> list[str]:
    """Return four deliberately corrupted variants of a generated test text."""
    words = generate_text(rng, 120).split()
    return [
        " ".join(word + "$$$" for word in words),
        " | ".join(words),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(words[:5] * 30),
    ]


def test_signals_match_python_reference(spark):
    rng = random.Random(0)
    alphabet = ["a", "b", "A", "é", "<", " ", " ", " ", "\n", "\r", "\u00a0"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 80))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a a a a",
        generate_text(rng, 200_000),
    ]
    actual = collect_sorted(
        with_signals(documents(spark, texts)), "doc_id", *MAIN_SIGNALS
    )
    assert actual == [
        (n, *reference_signals(text or "")) for n, text in enumerate(texts)
    ]


def test_computes_all_signals_for_single_text(spark):
    row = with_signals(documents(spark, ["BUY!! now now | 100\nÉté\n \nÉté"])).first()
    assert [row[name] for name in SIGNALS] == [
        7,
        21,
        1,
        3,
        1,
        0,
        2,
        15,
        5,
        2,
        5,
        4,
        4,
        1,
    ]


def test_rule_votes_at_thresholds_and_abstains_between(spark):
    high_is_junk = quality.Rule("", "n", "d", 0.1, 0.3)
    low_is_junk = quality.Rule("", "n", "d", 0.3, 0.1)
    rows = [(1, 10, 20), (2, 10, 20), (3, 10, 20), (3, 0, 20), (3, 10, 19)]
    votes_expr = F.array(high_is_junk.vote(), low_is_junk.vote())
    votes = evaluate(spark, votes_expr, "n int, d int, n_words int", rows)
    prose_vote = quality.PROSE
    junk_vote = quality.JUNK
    both_abstain = [quality.ABSTAIN] * 2
    assert votes == [
        [prose_vote, junk_vote],
        both_abstain,
        [junk_vote, prose_vote],
        both_abstain,
        both_abstain,
    ]


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    prose_accuracy = np.array([0.99, 0.95, 0.9, 0.7, 0.97])
    junk_accuracy = np.array([0.9, 0.6, 0.8, 0.7, 0.3])
    is_prose = rng.random((100_000, 1)) < 0.6
    is_correct = rng.random((100_000, 5)) < np.where(
        is_prose, prose_accuracy, junk_accuracy
    )
    votes = np.where(is_correct == is_prose, quality.PROSE, quality.JUNK)
    votes[rng.random(votes.shape) < 0.2] = quality.ABSTAIN

    model = quality.estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert model.prose_share == pytest.approx(0.6, abs=0.03)
    assert model.accuracy_on_prose == pytest.approx(prose_accuracy, abs=0.03)
    assert model.accuracy_on_junk == pytest.approx(junk_accuracy, abs=0.07)


def test_rejects_junk_and_keeps_prose_despite_one_failed_rule(spark):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, rng.randint(50, 300)) for _ in range(60)]
    repeated_lines_text = generate_text(rng, 100) + "\nchorus" * 5
    low_quality_texts = generate_low_quality_texts(rng) + generate_low_quality_texts(
        rng
    )
    assessed_df = quality.assess_quality(
        documents(spark, [repeated_lines_text, *clean_texts, *low_quality_texts])
    )
    assert values_by_id(assessed_df, "kept") == [True] * 61 + [False] * 8
    assert values_by_id(assessed_df, "objections")[0] == ["repeated_lines"]


@pytest.mark.parametrize("is_clean", [True, False])
def test_single_class_corpus_gets_uniform_label(spark, is_clean):
    rng = random.Random(1)
    texts = (
        [generate_text(rng, 50 + n) for n in range(40)]
        if is_clean
        else generate_low_quality_texts(rng) * 5
    )
    assert set(
        values_by_id(quality.assess_quality(documents(spark, texts)), "kept")
    ) == {is_clean}


def test_enforces_word_count_and_repetition_hard_limits(spark):
    words = [f"w{n}" for n in range(100)]
    word_lists = [
        words[:49],
        words[:50],
        words[:75] + words[:25],
        words[:74] + words[:25],
    ]
    assessed_df = quality.assess_quality(documents(spark, map(" ".join, word_lists)))
    assert values_by_id(assessed_df, "base_failed") == [True, False, False, True]


def test_filter_preserves_duplicates_null_ids_and_colliding_columns(spark):
    clean_text = generate_text(random.Random(0), 80)
    rows = [
        *EDGE_CASE_TEXTS,
        {"doc_id": None, "text": clean_text},
        *[{"doc_id": 0, "text": clean_text}] * 2,
    ]
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(["kept", "n_words", "row"], F.lit("x"))
    )
    filtered_df = quality.drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted(filtered_df, "doc_id", "text", "kept") == [
        (n, clean_text, "x") for n in (0, 0, None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert quality.assess_quality(documents(spark, [])).collect() == []
