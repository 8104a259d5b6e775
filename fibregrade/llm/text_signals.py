"""Surface-level text statistics used as inputs to the quality rules."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fibregrade.llm import arrays
from fibregrade.llm.frames import sanitize_text, with_kernel_columns
from fibregrade.llm.text import ASCII_WHITESPACE

SIGNALS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of markup and tables",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of three that occurs more than once",
    "n_stutters": "words that equal the word before",
    "n_letters": "letters and their combining marks",
    "n_capitals": "upper-case letters",
    "n_exclamations": "exclamation marks",
    "n_letter_words": "words with a letter",
    "n_quiet_words": "words with a letter that is not upper case",
    "n_short_words": "words with a letter and at most three characters",
    "n_noisy_words": "words in which a character other than a letter or digit is doubled",
}

SYMBOLS = "#*$%&|<>"

_LETTER, _CAPITAL, _QUIET, _SYMBOL, _PUNCTUATION, _DOUBLED = (
    1 << bit for bit in range(6)
)


def _character_flags(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return _LETTER | (_CAPITAL if character.isupper() else _QUIET)
    if character in ASCII_WHITESPACE or character.isnumeric():
        return 0
    return _PUNCTUATION | (_SYMBOL if character in SYMBOLS else 0)


def _repeated_ngram_mask(word_ids: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    trigram_ids = arrays.factorize_rows(
        text_idx[starts], *(word_ids[starts + i] for i in range(3))
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(word_ids), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask


def _compute_signals(batch: pa.Array) -> list:
    texts = batch.to_pylist()
    lines_per_text = [
        [line for line in text.split("\n") if line.strip(ASCII_WHITESPACE)]
        for text in texts
    ]
    code_points, offsets = arrays.code_points(texts)
    flags = arrays.map_characters(code_points, _character_flags, np.uint8)
    flags[1:][
        (code_points[1:] == code_points[:-1]) & (flags[1:] & _PUNCTUATION > 0)
    ] |= _DOUBLED

    is_word_char = ~arrays.is_ascii_whitespace(code_points)
    starts, ends = arrays.runs(is_word_char)
    first_word_idx = starts.searchsorted(offsets)
    char_offsets = arrays.lengths_to_offsets(ends - starts)
    word_ids, _ = arrays.dictionary_encode(code_points[is_word_char], char_offsets)
    text_idx = arrays.offsets_to_parent_indices(first_word_idx)
    word_flags = np.bitwise_or.reduceat(flags, starts)
    repeats_previous = (np.diff(word_ids, prepend=-1) == 0) & (
        np.diff(text_idx, prepend=-1) == 0
    )

    def count_chars(mask: np.ndarray) -> np.ndarray:
        return arrays.count_per_segment(mask, offsets)

    def count_words(mask: np.ndarray) -> np.ndarray:
        return arrays.count_per_segment(mask, first_word_idx)

    signals = {
        "n_words": np.diff(first_word_idx),
        "word_chars": np.diff(char_offsets[first_word_idx]),
        "n_symbols": count_chars(flags & _SYMBOL > 0),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": count_words(_repeated_ngram_mask(word_ids, text_idx)),
        "n_stutters": count_words(repeats_previous),
        "n_letters": count_chars(flags & _LETTER > 0),
        "n_capitals": count_chars(flags & _CAPITAL > 0),
        "n_exclamations": count_chars(code_points == ord("!")),
        "n_letter_words": count_words(word_flags & _LETTER > 0),
        "n_quiet_words": count_words(word_flags & _QUIET > 0),
        "n_short_words": count_words((word_flags & _LETTER > 0) & (ends - starts <= 3)),
        "n_noisy_words": count_words(word_flags & _DOUBLED > 0),
    }
    return [signals[name] for name in SIGNALS]


def with_signals(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the `SIGNALS` for each full text, overwriting same-name columns. Null counts as empty."""
    schema = ", ".join(f"{name} long" for name in SIGNALS)
    return with_kernel_columns(
        docs, _compute_signals, schema, sanitize_text(text_column)
    )
