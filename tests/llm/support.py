"""Synthetic documents and pure Python reference helpers for testing the corpus operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Inputs that commonly break text processing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\v\f ",
    "a",
    "  two  spaces  ",
    "no\u00a0break\u2003em\u0085next\u2028line\x1fsep",
    "nul\x00inside",
    "ÄÖÜ İstanbul ſ K ß ẞ",
    "e\u0301 नमस्ते 数据获取 🙂🧑‍🚀 \U0010ffff \ufffd",
    "<s> </s> <unk> <0x41> ▁mark ▁",
    "one\r\ntwo\r\none\r\n",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba be co da el fin gor hu is jan ka lo mer nu or pi ra sel tu ven".split()
_SHORT_WORDS = "the of and to in a is it on as".split()


def lower_ascii(text: str) -> str:
    return text.translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random pseudo-words, twenty per line."""

    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_SHORT_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    return "".join(
        random_word() + (".\n" if n % 20 == 19 else " ") for n in range(num_words)
    ).strip()


def document_table(rows: Iterable[str | None | dict]) -> pa.Table:
    """Build an Arrow table of documents from texts or row dicts. IDs default to the row index."""
    records = (row if isinstance(row, dict) else {"text": row} for row in rows)
    return pa.Table.from_pylist(
        [{"doc_id": n, **row} for n, row in enumerate(records)], DOCUMENTS
    )


def documents(spark: SparkSession, rows: Iterable[str | None | dict]) -> DataFrame:
    return spark.createDataFrame(document_table(rows)).coalesce(2)


def values_by_id(df: DataFrame, column: str) -> list:
    return [value for _, value in sorted(df.select("doc_id", column).collect())]
