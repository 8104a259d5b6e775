"""Word shingle sets for a batch of texts, and their exact intersection sizes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import xxhash

from fibregrade.llm import arrays

_SHINGLE_BATCH_SIZE = 2048


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


class Shingles:
    """The distinct `width`-word shingles of each text, after ASCII lowercasing.

    A text with fewer than `width` words forms a single shingle, and a text without words has none.
    Shingle ids are assigned by comparing words, so hash collisions cannot affect sizes or overlaps.
    """

    def __init__(self, texts: list[str], width: int) -> None:
        code_points, offsets = arrays.code_points(texts)
        is_word_char = ~arrays.is_ascii_whitespace(code_points)
        starts, ends = arrays.runs(is_word_char)
        self._letters = arrays.lower_ascii(code_points[is_word_char])
        self._word_offsets = arrays.lengths_to_offsets(ends - starts)
        self._first_words = starts.searchsorted(offsets)
        word_ids, self._vocabulary = arrays.dictionary_encode(
            self._letters, self._word_offsets
        )

        # Pad short texts to one full shingle with an out-of-vocabulary word id.
        lengths = np.diff(self._first_words)
        padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
        word_ids = np.insert(
            word_ids, np.repeat(self._first_words[1:], padding), len(self._vocabulary)
        )
        counts = np.maximum(lengths + padding - width + 1, 0)
        shingle_starts = arrays.concat_ranges(
            arrays.lengths_to_offsets(lengths + padding)[:-1], counts
        )
        shingle_ids = arrays.factorize_rows(
            *(word_ids[shingle_starts + i] for i in range(width))
        )

        unique_starts = shingle_starts[arrays.representative_indices(shingle_ids)]
        self._shingle_words = [word_ids[unique_starts + i] for i in range(width)]
        text_idx = np.repeat(np.arange(len(texts)), counts)
        self.texts, self._numbers = arrays.distinct_pairs(text_idx, shingle_ids)
        self.sizes = np.bincount(self.texts, minlength=len(texts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each entry of `texts`, based only on the shingle's words."""
        word_bytes = [*self._vocabulary.to_numpy(zero_copy_only=False), b""]
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)
        hashes = np.uint64(0)
        for word_ids in self._shingle_words:
            hashes = _splitmix64_finalize(hashes + word_hashes[word_ids])
        return hashes[self._numbers]

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each text's word sequence, used to detect exact duplicates."""
        lengths, digests = np.diff(self._word_offsets), []
        for start, end in pairwise(self._first_words.tolist()):
            digest = xxhash.xxh3_128(lengths[start:end], seed=end - start)
            digest.update(
                self._letters[self._word_offsets[start] : self._word_offsets[end]]
            )
            digests.append(digest.digest())
        return digests

    def overlap_of_halves(self) -> np.ndarray:
        """Count the shingles shared by corresponding texts in the two halves of the batch."""
        half = len(self.sizes) // 2
        pair_idx, _ = arrays.distinct_pairs(self.texts % half, self._numbers)
        return (
            self.sizes[:half]
            + self.sizes[half:]
            - np.bincount(pair_idx, minlength=half)
        )

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count shared shingles per left/right pair by matrix product. Not valid for self-pairs."""
        is_shared = np.bincount(self._numbers) > 1
        shared_mask = is_shared[self._numbers]
        text_idx = self.texts[shared_mask]
        columns = (np.cumsum(is_shared) - 1)[self._numbers[shared_mask]]
        batch_ids, columns = np.divmod(columns, _SHINGLE_BATCH_SIZE)
        counts = np.zeros((len(left), len(right)), np.int64)
        for batch_id in range(batch_ids.max(initial=-1) + 1):
            in_batch = batch_ids == batch_id
            incidence = np.zeros(
                (len(self.sizes), columns[in_batch].max() + 1), np.float32
            )
            incidence[text_idx[in_batch], columns[in_batch]] = 1
            counts += (incidence[left] @ incidence[right].T).astype(np.int64)
        return counts
