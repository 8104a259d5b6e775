"""Numpy building blocks for the kernels that run inside tasks.

Ragged data, such as the characters of many texts, is kept as one flat array with offsets: item `i`
is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# Kernels need some tens of bytes of working memory per byte of text, so they get small slices.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 256


def slices(*columns: pa.Array) -> Iterator[slice]:
    """Row ranges of about `SLICE_BYTES` each. A longer row is a range of its own, never cut."""
    sizes = np.full(len(columns[0]), _ROW_BYTES, np.int64)
    for column in columns:
        if not pa.types.is_primitive(column.type):
            measure = (
                pc.list_value_length
                if pa.types.is_nested(column.type)
                else pc.binary_length
            )
            sizes += measure(column).fill_null(0).to_numpy()
    before = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(before.searchsorted(before[start] + SLICE_BYTES, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """The item that each flat position belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of many ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def count_per_segment(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many positions of each item are marked."""
    return np.diff(np.flatnonzero(marks).searchsorted(offsets))


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Texts as code points with offsets. A space leads each text, and one more ends the array."""
    joined = " ".join(["", *texts, ""]).encode("utf-32-le")
    return np.frombuffer(joined, np.uint32), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def decode_code_points(points: np.ndarray) -> str:
    return points.astype(np.uint32, copy=False).tobytes().decode("utf-32-le")


def in_char_range(points: np.ndarray, first: str, last: str) -> np.ndarray:
    return (points >= ord(first)) & (points <= ord(last))


def is_ascii_whitespace(points: np.ndarray) -> np.ndarray:
    """ASCII white space, which is what separates words."""
    return (points == SPACE) | in_char_range(points, "\t", "\r")


def lower_ascii(points: np.ndarray) -> np.ndarray:
    return points + in_char_range(points, "A", "Z") * np.uint8(ord("a") - ord("A"))


def map_characters(
    points: np.ndarray, value_of: Callable[[str], int], dtype: type
) -> np.ndarray:
    """`value_of` for every code point, called once per distinct one."""
    seen = np.bincount(points)
    table = np.zeros(len(seen), dtype)
    present = np.flatnonzero(seen)
    table[present] = [value_of(chr(point)) for point in present.tolist()]
    return table.take(points)


def runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs of marked positions. Both outer positions are unmarked."""
    edges = np.flatnonzero(marks[1:] != marks[:-1]) + 1
    return edges[0::2], edges[1::2]


def dictionary_encode(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Number the items from 0, equal ones alike. Also gives the bytes of each distinct item."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    items = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return items.indices.to_numpy().astype(np.int64), items.dictionary


def _dense_rank(keys: np.ndarray, span: int) -> np.ndarray:
    """Each key's rank among the distinct keys, which are below `span`."""
    if span > len(keys):
        return np.unique(keys, return_inverse=True)[1]
    present = np.zeros(span, bool)
    present[keys] = True
    return (np.cumsum(present) - 1).take(keys)


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Number the rows of non-negative integer columns from 0, equal rows alike and no others."""
    keys = np.zeros(len(columns[0]), np.int64)
    span = 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if span * radix >= 1 << 63:
            keys, span = _dense_rank(keys, span), len(keys)
        keys *= radix
        keys += column
        span *= radix
    return _dense_rank(keys, span)


def representative_indices(numbers: np.ndarray) -> np.ndarray:
    """For each of the numbers 0, 1, ... that occur, a position that holds it."""
    positions = np.zeros(numbers.max(initial=-1) + 1, np.int64)
    positions[numbers] = np.arange(len(numbers))
    return positions


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of two columns of 31-bit numbers, in order."""
    shift = int(second.max(initial=0)).bit_length()
    width = (
        np.int32 if int(first.max(initial=0)).bit_length() + shift < 32 else np.int64
    )
    keys = first.astype(width) << shift | second.astype(width)
    keys.sort()
    keys = keys.take(np.flatnonzero(np.diff(keys, prepend=width(-1)) != 0)).astype(
        np.int64
    )
    return keys >> shift, keys & (1 << shift) - 1


class IntMap:
    """A hash table of non-negative integer keys that is read and filled an array at a time."""

    _EMPTY = -1
    _SLOTS_PER_KEY = 4
    _GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, default: int) -> None:
        self.default = default
        self._size = 0
        self._allocate(bits=10)

    def __len__(self) -> int:
        return self._size

    def get(self, keys: np.ndarray) -> np.ndarray:
        slots = self._home(keys)
        found, values = self._cells.take(slots, axis=0).T
        probing = np.flatnonzero((found != keys) & (found != self._EMPTY))
        step = 1
        while probing.size:
            found, values[probing] = self._cells.take(
                slots[probing] + step, axis=0, mode="wrap"
            ).T
            probing = probing[(found != keys[probing]) & (found != self._EMPTY)]
            step = step + 1
        return values.copy()

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Store keys that are distinct and not yet present."""
        cells = np.column_stack([keys, values])
        self._size += len(cells)
        if self._SLOTS_PER_KEY * self._size > len(self._cells):
            cells = np.vstack([self._cells[self._cells[:, 0] != self._EMPTY], cells])
            self._allocate(bits=(self._SLOTS_PER_KEY * self._size).bit_length())
        stored_keys = self._cells[:, 0]
        slots = self._home(cells[:, 0])
        while len(cells):
            free = stored_keys[slots] == self._EMPTY
            stored_keys[slots[free]] = cells[free, 0]
            placed = stored_keys[slots] == cells[:, 0]
            self._cells[slots[placed]] = cells[placed]
            cells = cells[~placed]
            slots = (slots[~placed] + 1) % len(stored_keys)

    def _allocate(self, bits: int) -> None:
        self._cells = np.tile(
            np.array([self._EMPTY, self.default], np.int64), (1 << bits, 1)
        )
        self._shift = np.uint64(64 - bits)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * self._GOLDEN_RATIO >> self._shift).view(np.int64)
