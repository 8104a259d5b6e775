"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter
has a fixed random vector of +1 and -1. An n-gram vector is the element-wise product of its letter
vectors, each rotated by its position. A text's profile is the sum of its n-gram vectors, and a
language's prototype is the sum of its training profiles. Each text is assigned the language whose
prototype has the highest cosine similarity.

N-grams are deduplicated within each text so that a repeated word cannot dominate a profile. Letters
are lowercased, and each run of other characters is collapsed into one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import shake_128
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibregrade.llm import arrays
from fibregrade.llm.frames import (
    quoted_col,
    broadcast_model,
    sanitize_text,
    with_kernel_columns,
)

UNDETERMINED = "und"
# Prototypes are broadcast. Exceeding this limit indicates that the wrong label column was used.
MAX_LANGUAGES = 4096

_MATRIX_ROWS = 32
_NIBBLE_MAX = 15
_NGRAM_BATCH_SIZE = 32 * _NIBBLE_MAX


def _count_ones(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Count set bits per position across the given rows, using 16 four-bit counters per word."""
    selected = np.zeros(
        (len(rows) + -len(rows) % _NIBBLE_MAX, vectors.shape[1]), np.uint8
    )
    vectors.take(rows, axis=0, out=selected[: len(rows)], mode="clip")
    words = selected.view(np.uint64).reshape(_NIBBLE_MAX, -1)
    nibbles = np.array(
        [(words >> shift & 0x1111111111111111).sum(axis=0) for shift in range(4)]
    )
    nibbles = nibbles.view(np.uint8).reshape(4, -1, vectors.shape[1])
    return (
        np.concatenate([nibbles & 15, nibbles >> 4])
        .sum(axis=1, dtype=np.uint16)
        .T.ravel()
    )


@dataclass(frozen=True)
class TextProfiler:
    """Builds text profiles. Vectors are bit-packed (1 encodes -1), so multiplication is XOR."""

    dimensions: int = 4096
    gram_length: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.gram_length < 1
            or self.dimensions < 8 * self.gram_length
            or self.dimensions % 64
        ):
            raise ValueError(
                "dimensions must be a multiple of 64, with 8 or more per gram letter"
            )

    def profiles(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Yield the profile of each text. A text without letters has an all-zero profile."""
        text_indices, ngram_ids, vectors = self._grams(texts)
        for start, end in pairwise(
            text_indices.searchsorted(np.arange(len(texts) + 1)).tolist()
        ):
            negative_counts = np.zeros(self.dimensions, np.int32)
            for offset in range(start, end, _NGRAM_BATCH_SIZE):
                negative_counts += _count_ones(
                    vectors, ngram_ids[offset : min(end, offset + _NGRAM_BATCH_SIZE)]
                )
            yield end - start - 2 * negative_counts

    def bundles(self, texts: list[str], groups: np.ndarray) -> np.ndarray:
        """Sum the profiles in each group, unpacking each distinct n-gram only once."""
        text_indices, ngram_ids, vectors = self._grams(texts)
        weights = np.zeros((groups.max() + 1, len(vectors)), np.float32)
        np.add.at(
            weights.reshape(-1),
            groups[text_indices] * len(vectors) + ngram_ids,
            np.float32(1),
        )
        negative_counts = np.zeros((len(weights), self.dimensions))
        for offset in range(0, len(vectors), _MATRIX_ROWS):
            chunk = slice(offset, offset + _MATRIX_ROWS)
            bits = np.unpackbits(vectors[chunk], axis=1, bitorder="little")
            negative_counts += weights[:, chunk] @ bits.astype(np.float32)
        return (
            weights.sum(axis=1, dtype=float, keepdims=True) - 2 * negative_counts
        ).astype(np.int64)

    def _grams(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct (text index, n-gram id) pairs and the vector of each n-gram."""
        code_points, offsets = arrays.code_points(texts)
        alphabet = {" ": 0}

        def get_letter_id(character: str) -> int:
            letter = character.lower() if character.isalpha() else " "
            return alphabet.setdefault(letter, len(alphabet))

        letters = arrays.map_characters(code_points, get_letter_id, np.int32)
        keep_mask = np.append(True, (letters[1:] > 0) | (letters[:-1] > 0))
        keep_mask[offsets] = True
        offsets = arrays.lengths_to_offsets(
            arrays.count_per_segment(keep_mask, offsets)
        )
        # Each letter is the center of one n-gram. Pad with spaces so none crosses a text boundary.
        letters = np.insert(letters[keep_mask], np.repeat(offsets, self.gram_length), 0)
        offsets += self.gram_length * np.arange(len(offsets))
        centers = np.flatnonzero(letters)
        starts = centers - self.gram_length // 2
        letters_by_position = [
            letters[i:].take(starts) for i in range(self.gram_length)
        ]
        ngram_ids = arrays.factorize_rows(*letters_by_position)

        n_bytes = self.dimensions // 8
        random_bytes = b"".join(
            shake_128(f"{self.seed}:{x}".encode()).digest(n_bytes) for x in alphabet
        )
        letter_vectors = np.frombuffer(random_bytes, np.uint8).reshape(-1, n_bytes)
        representatives = arrays.representative_indices(ngram_ids)
        vectors = np.zeros((len(representatives), n_bytes), np.uint8)
        for position, letter_ids in enumerate(letters_by_position):
            vectors ^= np.roll(letter_vectors, position, axis=1)[
                letter_ids[representatives]
            ]
        return (
            *arrays.distinct_pairs(
                arrays.offsets_to_parent_indices(centers.searchsorted(offsets)),
                ngram_ids,
            ),
            vectors,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in code point order, with one L2-normalized prototype row per language."""

    profiler: TextProfiler
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        languages = [UNDETERMINED] * len(texts)
        scores = [0.0] * len(texts)
        for i, profile in enumerate(
            self.profiler.profiles(texts) if self.languages else ()
        ):
            if norm := np.linalg.norm(profile):
                similarities = self.prototypes @ (profile / norm)
                languages[i] = self.languages[similarities.argmax()]
                scores[i] = min(1.0, max(0.0, similarities.max()))
        return languages, scores


def train_language_model(
    docs: DataFrame,
    profiler: TextProfiler = TextProfiler(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a model by summing text profiles into one prototype per label.

    Rows with no label or no letters are ignored, and duplicate rows each count. Each task
    pre-aggregates its rows, so a dominant language does not become a hot key. The sums are
    integers, so the model does not depend on how the rows are partitioned.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for chunk in arrays.slices(batch["text"]):
                labels = batch["label"][chunk].dictionary_encode()
                groups = labels.indices.to_numpy().astype(np.int64)
                label_sums = profiler.bundles(batch["text"][chunk].to_pylist(), groups)
                for label, vector in zip(labels.dictionary.to_pylist(), label_sums):
                    totals[label] = totals.get(label, 0) + vector
        if totals:
            yield pa.record_batch(
                {"label": list(totals), "vector": list(totals.values())}
            )

    labelled = docs.select(
        quoted_col(label_column).cast("string").alias("label"),
        sanitize_text(text_column).alias("text"),
    ).filter(F.col("label").isNotNull())
    label_sums = (
        labelled.mapInArrow(aggregate_partition, "label string, vector array<long>")
        .select("label", F.posexplode("vector").alias("dimension", "value"))
        .groupBy("label", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("label")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"].alias(
                "vector"
            )
        )
        .orderBy("label")
        .take(MAX_LANGUAGES + 1)
    )
    if len(label_sums) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} holds more than {MAX_LANGUAGES} languages")
    nonzero_sums = {label: vector for label, vector in label_sums if any(vector)}
    prototypes = np.array(list(nonzero_sums.values()), np.float64).reshape(
        -1, profiler.dimensions
    )
    prototypes /= np.linalg.norm(prototypes, axis=1, keepdims=True)
    return LanguageModel(profiler, tuple(nonzero_sums), prototypes)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language as `lang_pred` and its cosine similarity (0 to 1) as `score`.

    Each prediction uses only the row's full text. Null texts, texts without letters, and all texts
    under an empty model get `und` and 0. Ties go to the first language. Produces one output row per
    input row without a shuffle, so duplicates are preserved and empty input gives empty output.
    Existing columns with the output names are replaced.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return with_kernel_columns(
        docs,
        lambda texts: model_broadcast.value.predict(texts.to_pylist()),
        "lang_pred string, score double",
        sanitize_text(text_column),
    )
