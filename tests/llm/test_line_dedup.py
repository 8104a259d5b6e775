from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from fibregrade.llm.line_dedup import drop_common_lines
from tests.llm.support import EDGE_CASE_TEXTS, documents, lower_ascii, values_by_id
from tests.support import physical_plan, collect_sorted


def brute_force_line_dedup(texts: list[str | None], min_documents: int) -> list[tuple]:
    def normalize(line: str) -> str:
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    doc_lines = [(text or "").split("\n") for text in texts]
    doc_freq = Counter(
        key for lines in doc_lines for key in set(map(normalize, lines)) if key
    )
    retained = [
        [line for line in lines if doc_freq[normalize(line)] < min_documents]
        for lines in doc_lines
    ]
    return [
        (
            n,
            text and "\n".join(retained[n]),
            len(doc_lines[n]),
            len(doc_lines[n]) - len(retained[n]),
        )
        for n, text in enumerate(texts)
    ]


def test_matches_brute_force_without_python_udfs(spark):
    rng = random.Random(0)
    chars = ["a", "A", "é", "É", "K", "k", " ", "\t", "\r", "\u00a0", "\n", "\n", "\n"]
    texts = [
        "".join(rng.choices(chars, k=rng.randint(0, 25))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    cleaned = drop_common_lines(documents(spark, texts), min_documents=4)
    assert collect_sorted(
        cleaned, "doc_id", "text", "n_lines", "n_dropped"
    ) == brute_force_line_dedup(texts, 4)
    assert "Python" not in physical_plan(cleaned)


def test_threshold_counts_distinct_documents_not_lines_or_rows(spark):
    duplicate = {"doc_id": 2, "text": "three\ntwo"}
    rows = ["Three \none\none\none", "three\ntwo", duplicate, duplicate]
    cleaned = drop_common_lines(documents(spark, rows), min_documents=3)
    assert values_by_id(cleaned, "text") == ["one\none\none", "two", "two", "two"]


def test_rows_with_duplicate_or_null_ids_are_cleaned_independently(spark):
    rows = [
        {"doc_id": n, "text": text}
        for n in (1, None)
        for text in (f"menu\n{n}", "x\nmenu")
    ]
    colliding_cols = dict.fromkeys(["loss", "lines", "key", "n_lines"], F.lit("mine"))
    cleaned = drop_common_lines(
        documents(spark, rows).withColumns(colliding_cols), min_documents=4
    )
    assert collect_sorted(cleaned, "doc_id", "text") == [
        (1, "1"),
        (1, "x"),
        (None, "None"),
        (None, "x"),
    ]
    assert (
        collect_sorted(cleaned, "loss", "lines", "key", "n_lines")
        == [("mine", "mine", "mine", 2)] * 4
    )


def test_handles_document_with_many_lines_and_downstream_filter(spark):
    cleaned = drop_common_lines(
        documents(spark, ["ad\nown\n" * 100_000, "AD"]), min_documents=2
    )
    assert values_by_id(cleaned.filter("text != 'x'"), "text") == [
        "own\n" * 100_000,
        "",
    ]


def test_empty_input(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []
