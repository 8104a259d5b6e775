from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from fibregrade.llm.licenses import Notice, find_notices
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_text,
    values_by_id,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(prev[j] + (source_char != target_char), prev[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def brute_force_matches(text: str, notice: Notice) -> list[tuple]:
    words = list(WORD.finditer(lower_ascii(text)))
    candidates = [
        (
            edit_distance(" ".join(w[0] for w in words[start:stop]), notice.phrase),
            start,
            stop,
        )
        for start in range(len(words))
        for stop in range(start + 1, min(start + 6, len(words)) + 1)
    ]
    matches, covered = [], set()
    for edits, start, stop in sorted(candidates):
        if (
            edits == 0
            or edits <= notice.max_edits
            and covered.isdisjoint(range(start, stop))
        ):
            covered.update(range(start, stop))
            matches.append(
                (*notice[:2], edits, start, words[start].start(), words[stop - 1].end())
            )
    return matches


def test_fuzzy_search_matches_brute_force_on_random_misspellings(spark):
    notices = [
        Notice("mit", "mit license", 1),
        Notice("gpl", "general public license", 3),
    ]
    rng = random.Random(0)

    def misspell() -> str:
        letters = list(rng.choice(notices).phrase)
        for _ in range(rng.randint(0, 4)):
            pos = rng.randrange(len(letters))
            letters[pos : pos + rng.randint(0, 1)] = rng.choice(
                ["", "x", "E", " ", "é", "--"]
            )
        return "".join(letters)

    texts = [
        rng.choice(["", " ", ". the "]).join([misspell(), misspell()])
        for _ in range(250)
    ]
    matches_by_doc = values_by_id(
        find_notices(documents(spark, texts), notices), "notices"
    )
    for text, matches in zip(texts, matches_by_doc):
        expected = [
            match for notice in notices for match in brute_force_matches(text, notice)
        ]
        assert sorted(map(tuple, matches)) == sorted(expected), text
    assert {notice.edits for matches in matches_by_doc for notice in matches} == {
        0,
        1,
        2,
        3,
    }


def test_match_offsets_refer_to_original_text(spark):
    # The misspellings are intentional, synthetic test data.
    text = "🙂 Under the MIT\n  Licence; CC BY-NC 4.0. Al rights reserved!"
    (matches,) = values_by_id(find_notices(documents(spark, [text])), "notices")
    assert [(n.label, n.edits, n.word, text[n.start : n.end]) for n in matches] == [
        ("mit", 1, 3, "MIT\n  Licence"),
        ("cc-by-nc", 0, 5, "CC BY-NC"),
        ("proprietary", 1, 10, "Al rights reserved"),
    ]


def test_matches_respect_document_and_word_boundaries(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ends in mit",
        "license first",
        "submit license",
        "the mit licensees",
    ]
    scanned = find_notices(documents(spark, texts))
    assert values_by_id(scanned, "notices") == [[]] * len(texts)
    expected = [len(WORD.findall(lower_ascii(text or ""))) for text in texts]
    assert values_by_id(scanned, "n_words") == expected


def test_finds_notice_at_end_of_long_text_in_duplicate_rows_with_null_ids(spark):
    row = {
        "doc_id": None,
        "text": (generate_text(random.Random(0), 1000) + " ") * 300 + "Apache License",
    }
    docs = documents(spark, [row, row]).withColumn("notices", F.lit("earlier"))
    actual = [row.notices for row in find_notices(docs).select("notices").collect()]
    assert [[(n.label, n.word) for n in matches] for matches in actual] == [
        [("apache", 300_000)]
    ] * 2


def test_empty_input(spark):
    assert find_notices(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "notices", [[], [Notice("short", "ab", 2)], [Notice("blank", "--", 0)]]
)
def test_rejects_notices_that_match_anything_or_nothing(spark, notices):
    with pytest.raises(ValueError):
        find_notices(documents(spark, []), notices)
