"""Detect short license notices with fuzzy matching.

Texts and notices are normalized to words separated by single spaces, with A to Z lowercased.
A word is a run of ASCII letters, digits and non-ASCII characters. A notice that allows `k` edits
is split into `k + 1` seeds, so every match must contain at least one seed unchanged. A single
Aho-Corasick pass finds the seeds, and fuzzy matching verifies only the text around them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from fibregrade.llm import arrays
from fibregrade.llm.frames import sanitize_text, with_kernel_columns


class Notice(NamedTuple):
    """A labelled license phrase and the maximum Levenshtein distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int


# Names and standard phrases of common licenses. Names that differ from another license's by a
# character or two must match exactly.
NOTICES = (
    Notice("agpl", "affero general public license", 2),
    Notice("apache", "apache license", 2),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 3),
    Notice("cc-by", "cc by 4.0", 0),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by-nc", 0),
    Notice("cc-by-nc", "attribution-noncommercial", 2),
    Notice("cc-by-nd", "cc by-nd", 0),
    Notice("cc-by-sa", "cc by-sa", 0),
    Notice("cc-by-sa", "attribution-sharealike", 2),
    Notice("cc0", "cc0 1.0", 0),
    Notice("gpl", "general public license", 3),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit license", 1),
    Notice("mit", "permission is hereby granted, free of charge", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("proprietary", "all rights reserved", 2),
    Notice("public-domain", "released into the public domain", 3),
)

_SCHEMA = """
    n_words long,
    notices array<struct<
        label: string, phrase: string, edits: int, word: long, start: long, end: long
    >>"""


class _WordBuffer:
    """The words of a batch of texts joined into one string, with a space before and after each."""

    def __init__(self, texts: Sequence[str]) -> None:
        code_points, self._text_offsets = arrays.code_points(texts)
        code_points = arrays.lower_ascii(code_points)
        word_mask = (
            arrays.in_char_range(code_points, "a", "z")
            | arrays.in_char_range(code_points, "0", "9")
            | (code_points > 0x7F)
        )
        self._starts, self._ends = arrays.runs(word_mask)
        code_points[self._ends] = arrays.SPACE
        word_mask[self._ends] = word_mask[0] = True

        self.joined = arrays.decode_code_points(code_points[word_mask])
        self.first_words = self._starts.searchsorted(self._text_offsets)
        self._places = arrays.lengths_to_offsets(self._ends - self._starts + 1) + 1
        self._text_places = self._places[self.first_words]

    def text_around(self, position: int) -> tuple[int, int, int]:
        """Return the index of the text at `position` in `joined`, and its span in `joined`."""
        text_idx = int(self._text_places[1:].searchsorted(position, "right"))
        return (
            text_idx,
            int(self._text_places[text_idx]),
            int(self._text_places[text_idx + 1]) - 1,
        )

    def locate(self, text_idx: int, start: int, end: int) -> tuple[int, int, int]:
        """Map a word-aligned span of `joined` to its first word index and span in the text."""
        start_word, end_word = self._places.searchsorted([start, end])
        text_offset = self._text_offsets[text_idx] + 1
        span = (
            self._starts[start_word] - text_offset,
            self._ends[end_word - 1] - text_offset,
        )
        return start_word - self.first_words[text_idx], *span


class _NoticeScanner:
    def __init__(self, notices: Sequence[Notice]) -> None:
        if not notices:
            raise ValueError("there are no notices to look for")
        self._notices = [
            n._replace(phrase=_WordBuffer([n.phrase]).joined.strip(" "))
            for n in notices
        ]
        self._patterns = []
        seeds = defaultdict(list)
        for notice_idx, (label, phrase, max_edits) in enumerate(self._notices):
            if not 0 <= max_edits < len(phrase):
                raise ValueError(
                    f"a notice of {label} needs more characters than edits"
                )
            fuzzy_pattern = f"(?:{regex.escape(phrase)}){{e<={max_edits}}}"
            self._patterns.append(regex.compile(fuzzy_pattern, regex.BESTMATCH))
            seed_offsets = [
                len(phrase) * n // (max_edits + 1) for n in range(max_edits + 2)
            ]
            for start, end in pairwise(seed_offsets):
                seeds[phrase[start:end]].append((notice_idx, end))
        self._seeds = ahocorasick.Automaton()
        for seed, occurrences in seeds.items():
            self._seeds.add_word(seed, occurrences)
        self._seeds.make_automaton()

    def __call__(self, texts: pa.Array) -> list:
        words = _WordBuffer(texts.to_pylist())
        matches = [[] for _ in range(len(texts))]
        matched_positions = set()
        for edits, start, end, notice_idx, text_idx in sorted(
            set(self._matches(words))
        ):
            positions = {(notice_idx, pos) for pos in range(start, end)}
            if edits == 0 or matched_positions.isdisjoint(positions):
                matched_positions |= positions
                label, phrase, _ = self._notices[notice_idx]
                matches[text_idx].append(
                    (label, phrase, edits, *words.locate(text_idx, start, end))
                )
        sorted_matches = [
            sorted(notices, key=lambda notice: (notice[3:], notice))
            for notices in matches
        ]
        return [np.diff(words.first_words), sorted_matches]

    def _matches(self, words: _WordBuffer) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield each word-aligned span around a seed that matches its notice within `max_edits`."""
        candidates = {
            (notice_idx, last_pos + 1 - seed_end, words.text_around(last_pos))
            for last_pos, occurrences in self._seeds.iter(words.joined)
            for notice_idx, seed_end in occurrences
        }
        joined = words.joined
        for notice_idx, expected_start, (text_idx, text_start, text_end) in candidates:
            _, phrase, max_edits = self._notices[notice_idx]
            starts, ends = (
                range(
                    max(text_start, pos - max_edits), min(text_end, pos + max_edits) + 1
                )
                for pos in (expected_start, expected_start + len(phrase))
            )
            for start in (pos for pos in starts if joined[pos - 1] == " "):
                for end in (pos for pos in ends if pos > start and joined[pos] == " "):
                    if match := self._patterns[notice_idx].fullmatch(joined[start:end]):
                        yield sum(match.fuzzy_counts), start, end, notice_idx, text_idx


def find_notices(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, text_column: str = "text"
) -> DataFrame:
    """Add `n_words` and `notices`, the notices matched anywhere in each text, ordered by position.

    A match covers whole words. It contains the `label`, `phrase` and `edits`, the index of its
    first `word`, and its `start` and `end` in code points. Indices are zero-based and `end` is
    exclusive. All exact matches are reported. Other overlapping matches of the same notice are
    resolved by fewest edits, then earliest position.

    A null or empty text has no words and no notices. Produces one output row per input row without
    a shuffle, so duplicates are preserved and empty input gives empty output. Existing columns with
    the output names are replaced.
    """
    return with_kernel_columns(
        docs, _NoticeScanner(notices), _SCHEMA, sanitize_text(text_column)
    )
