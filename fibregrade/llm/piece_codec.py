"""SentencePiece encoding and decoding using vectorised BPE merges.

A batch of texts is flattened into one symbol array and split into words wherever no piece can span
two adjacent symbols. Each round uses a segmented minimum to find the leftmost lowest-rank pair in
every distinct word, merges those pairs at once, and compacts the array. A word is complete when it
has no mergeable pairs left. The resulting ids match those of the sentencepiece library.

All three operators are row-wise transformations with no shuffle. Input columns pass through, except
those named like an output column, which are overwritten. Duplicate rows are preserved, and empty
input produces empty output.
"""

from __future__ import annotations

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
from fibregrade.llm.piece_model import NO_RANK, SPACE_MARK, PieceModel, load_model

# A word needs one round per merge, so longer words are pre-split at stable piece boundaries.
_LONG_WORD = 512
_STRIDE = 16


class Encoder:
    """Encodes texts as lists of piece ids."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._ids = {
            piece: i for i, piece in enumerate(model.pieces) if piece in model.ranks
        }
        self._byte_ids = np.array(model.byte_ids, np.int32)
        # Out-of-vocabulary sentinel id that terminates words and marks unmergeable pairs.
        self._none = len(model.pieces)
        self._ranks = np.array(
            [model.ranks.get(piece, NO_RANK) for piece in (*model.pieces, "")]
        )

        ids = self._ids
        merge_rules = [
            (ids[piece[:split]], ids[piece[split:]], piece_id)
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        ]
        left, right, merged = np.array(merge_rules, np.int64).reshape(-1, 3).T
        self._merges = arrays.IntMap(default=self._none)
        self._merges.add(left << 32 | right, merged)

        char_ids = {char: i for i, char in enumerate(model.alphabet, start=1)}
        self._letters = np.array([char_ids.get(piece, 0) for piece in model.pieces])
        self._adjacent = np.zeros((len(char_ids) + 1, len(char_ids) + 1), bool)
        for first, second in {pair for piece in ids for pair in pairwise(piece)}:
            self._adjacent[char_ids[first], char_ids[second]] = True

    def __call__(self, texts: pa.Array) -> pa.Array:
        symbols, text_offsets = self._symbols(texts.to_pylist())
        word_offsets = self._cut_into_words(symbols, text_offsets)
        word_ids, _ = arrays.dictionary_encode(symbols, word_offsets)

        unique_idx = arrays.representative_indices(word_ids)
        lengths = np.diff(word_offsets)[unique_idx]
        ids, offsets = self._merge(
            symbols[arrays.concat_ranges(word_offsets[unique_idx], lengths)], lengths
        )

        counts = np.diff(offsets)[word_ids]
        list_offsets = arrays.lengths_to_offsets(counts)[
            word_offsets.searchsorted(text_offsets)
        ]
        all_ids = ids[arrays.concat_ranges(offsets[word_ids], counts)]
        return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), all_ids)

    def _symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return per-character ids and text offsets, with byte fallback for unknown characters."""
        code_points, offsets = arrays.code_points(texts)
        symbols = arrays.map_characters(
            code_points,
            lambda char: self._ids.get(char.replace(" ", SPACE_MARK), -1),
            np.int32,
        )
        unknown_idx = np.flatnonzero(symbols < 0)
        widths = np.ones(len(code_points), np.int64)
        widths[unknown_idx] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[unknown_idx], "right"
        )
        # The space before each text is the model's dummy prefix, which is omitted for empty texts.
        widths[offsets[:-1][np.diff(offsets) == 1]] = widths[-1] = 0

        symbols = np.repeat(symbols, widths)
        fallback_bytes = np.frombuffer(
            arrays.decode_code_points(code_points[unknown_idx]).encode(), np.uint8
        )
        symbols[symbols < 0] = self._byte_ids[fallback_bytes]
        return symbols, arrays.lengths_to_offsets(np.add.reduceat(widths, offsets[:-1]))

    def _cut_into_words(
        self, symbols: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        char_ids = self._letters.take(symbols)
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._adjacent.take(
            char_ids[:-1] * len(self._adjacent) + char_ids[1:]
        )
        is_boundary[text_offsets] = True

        offsets = np.flatnonzero(is_boundary)
        for word_idx in np.flatnonzero(np.diff(offsets) > _LONG_WORD):
            stable_end, word_end = offsets[word_idx : word_idx + 2].tolist()
            for scan_end in range(stable_end + _STRIDE, word_end, _STRIDE):
                pending = "".join(
                    self._model.pieces[i] for i in symbols[stable_end:scan_end].tolist()
                )
                stable_end += self._model.settled_ends(pending).bit_length() - 1
                is_boundary[stable_end] = True
        return np.flatnonzero(is_boundary)

    def _merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to words of the given lengths and return their piece ids and offsets."""
        symbols = np.insert(symbols.astype(np.int64), np.cumsum(lengths), self._none)
        lengths = lengths + 1
        word_offsets = arrays.lengths_to_offsets(lengths)
        output = np.full(len(symbols), self._none, np.int32)
        positions = np.arange(len(symbols))
        candidates = self._pieces_of(symbols, np.roll(symbols, -1))

        while lengths.size:
            # Pack the position into the low bits so the minimum is the leftmost lowest-rank pair.
            priorities = self._ranks.take(candidates) << 32 | np.arange(len(candidates))
            min_priorities = np.minimum.reduceat(
                priorities, arrays.lengths_to_offsets(lengths)[:-1]
            )
            can_merge = min_priorities >> 32 < NO_RANK
            merge_idx = min_priorities[can_merge] & 0xFFFFFFFF
            symbols[merge_idx] = merged = candidates[merge_idx]
            candidates[merge_idx - 1] = self._pieces_of(symbols[merge_idx - 1], merged)
            candidates[merge_idx] = self._pieces_of(merged, symbols[merge_idx + 2])

            is_active = np.repeat(can_merge, lengths)
            done_idx = np.flatnonzero(~is_active)
            output[positions[done_idx]] = symbols[done_idx]
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            candidates = candidates[active_idx]
            positions = positions[active_idx]
            lengths = lengths[can_merge] - 1

        token_idx = np.flatnonzero(output != self._none)
        return output[token_idx], token_idx.searchsorted(word_offsets)

    def _pieces_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merges.get(left << 32 | right)


class Decoder:
    """Decodes lists of piece ids into texts."""

    def __init__(self, model: PieceModel) -> None:
        self._size = len(model.pieces)
        overrides = {
            piece_id: text.encode() for piece_id, text in model.special_surfaces.items()
        }
        overrides |= {
            piece_id: bytes([value]) for value, piece_id in enumerate(model.byte_ids)
        }
        # Lookup table layout: mid-text forms, start-of-text forms, then U+FFFD for invalid bytes.
        surfaces = [
            overrides.get(
                piece_id, piece.removeprefix(prefix).replace(SPACE_MARK, " ").encode()
            )
            for prefix in ("", SPACE_MARK)
            for piece_id, piece in enumerate(model.pieces)
        ]
        self._surfaces = pa.array([*surfaces, "�".encode()], pa.large_binary())
        self._widths = np.array(
            [len(surface) for surface in self._surfaces.to_pylist()]
        )
        self._byte_values = np.zeros(self._size, np.uint8)
        self._byte_values[model.byte_ids] = np.arange(256)

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy().astype(np.int64)
        offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        if ids.size and not 0 <= ids.min() <= ids.max() < self._size:
            raise ValueError(f"piece ids must be from 0 to {self._size - 1}")

        is_invalid = self._broken_bytes(ids, offsets)
        nonempty_idx = np.append(np.flatnonzero(self._widths[ids]), len(ids))
        first_idx = nonempty_idx[nonempty_idx.searchsorted(offsets[:-1])]
        ids[first_idx[first_idx < offsets[1:]]] += self._size
        ids[is_invalid] = 2 * self._size

        text_offsets = arrays.lengths_to_offsets(self._widths[ids])[offsets]
        buffers = [
            None,
            pa.py_buffer(text_offsets),
            self._surfaces.take(ids).buffers()[2],
        ]
        return pa.Array.from_buffers(pa.large_string(), len(id_lists), buffers)

    def _broken_bytes(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the byte pieces that are not part of a valid UTF-8 sequence."""
        byte_values = np.insert(self._byte_values[ids], offsets[:-1], 0)
        sanitized = (
            byte_values.tobytes()
            .decode(errors="surrogateescape")
            .encode(errors="replace")
        )
        separators = offsets[:-1] + np.arange(len(offsets) - 1)
        return np.delete(byte_values != np.frombuffer(sanitized, np.uint8), separators)


def encode(
    docs: DataFrame, model_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Add `token_ids`, the piece ids of each full text. Null or empty text gives an empty array."""
    encoder = broadcast_model(docs.sparkSession, Encoder(load_model(model_path)))
    return with_kernel_columns(
        docs,
        lambda texts: [encoder.value(texts)],
        "token_ids array<int>",
        sanitize_text(text_column),
    )


def decode(
    df: DataFrame, model_path: str | None = None, ids_column: str = "token_ids"
) -> DataFrame:
    """Add `decoded`, the text decoded from each array of ids.

    Null arrays decode to an empty string, null ids are skipped, and invalid UTF-8 bytes decode to
    U+FFFD. An out-of-vocabulary id raises an error, as it means the ids come from another model.
    """
    decoder = broadcast_model(df.sparkSession, Decoder(load_model(model_path)))
    id_lists = F.array_compact(quoted_col(ids_column))
    return with_kernel_columns(
        df, lambda ids: [decoder.value(ids)], "decoded string", id_lists
    )


def round_trip(
    docs: DataFrame, model_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Apply `encode` and then `decode` in a single pass through the Python worker."""
    model = load_model(model_path)
    codec = broadcast_model(docs.sparkSession, (Encoder(model), Decoder(model)))

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        encoder, decoder = codec.value
        ids = encoder(texts)
        return [ids, decoder(ids)]

    schema = "token_ids array<int>, decoded string"
    return with_kernel_columns(
        docs, encode_and_decode, schema, sanitize_text(text_column)
    )
