"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog Space", 2017).

A single hash assigns a set's elements to buckets. Each bucket's minimum hash is stored in a 16-bit
register like a floating-point number: its leading-zero count and the ten bits after the first 1 bit.

Small sets leave buckets empty, and LSH bands of empty buckets would match everything. Each empty
bucket therefore copies the register of another, chosen in a fixed per-bucket random order
(Shrivastava, "Optimal Densification", 2017). Densified registers are flagged so that they are used
for banding but excluded from similarity estimates.
"""

from __future__ import annotations

import numpy as np

BUCKETS = 256
REGISTER_BYTES = 2

# Maximum probability that a pair exactly at the threshold shares no band. The probability falls
# steeply above the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-5

_MANTISSA_BITS = 10
_MAX_ZEROS = 31
_DENSIFIED_FLAG = np.uint16(1 << 15)
_FRACTION_BITS = 52
# An estimate prunes a pair only if it is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5.5

_DENSIFICATION_ORDER = (
    np.random.RandomState(0)
    .random_sample((BUCKETS, BUCKETS))
    .argsort(0)
    .astype(np.uint8)
)


def sketch(set_ids: np.ndarray, hashes: np.ndarray, num_sets: int) -> np.ndarray:
    """Build one row of registers per set from each element's set id and hash."""
    buckets = (hashes >> np.uint64(_FRACTION_BITS)).astype(np.int64) % BUCKETS
    fractions = ((hashes & np.uint64((1 << _FRACTION_BITS) - 1)) + 0.5) / (
        1 << _FRACTION_BITS
    )
    min_hashes = np.ones(num_sets * BUCKETS)
    np.minimum.at(min_hashes, set_ids * BUCKETS + buckets, fractions)
    min_hashes = min_hashes.reshape(num_sets, BUCKETS)

    significands, exponents = np.frexp(min_hashes)
    mantissas = ((2 * significands - 1) * (1 << _MANTISSA_BITS)).astype(np.uint16)
    leading_zeros = np.clip(-exponents, 0, _MAX_ZEROS).astype(np.uint16)
    is_filled = min_hashes < 1
    registers = np.where(
        is_filled, leading_zeros << _MANTISSA_BITS | mantissas, _DENSIFIED_FLAG
    )

    rows, empty_buckets = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    for probes in _DENSIFICATION_ORDER:
        source_buckets = probes[empty_buckets]
        is_hit = is_filled[rows, source_buckets]
        registers[rows[is_hit], empty_buckets[is_hit]] |= registers[
            rows[is_hit], source_buckets[is_hit]
        ]
        rows = rows[~is_hit]
        empty_buckets = empty_buckets[~is_hit]
    return registers


def registers_per_band(threshold: float) -> int:
    """Return the largest band size within `MAX_FALSE_NEGATIVE_RATE`, to minimize false positives."""
    band_sizes = range(1, BUCKETS + 1)
    valid_sizes = [
        n
        for n in band_sizes
        if (1 - threshold**n) ** (BUCKETS // n) <= MAX_FALSE_NEGATIVE_RATE
    ]
    if not 0 < threshold <= 1 or not valid_sizes:
        raise ValueError(
            f"{BUCKETS} buckets cannot find a similarity of {threshold} reliably"
        )
    return max(valid_sizes)


def _mean_cell_widths(load_factors: np.ndarray) -> np.ndarray:
    """Return the expected width of the minimum hash's quantization interval for each load factor."""
    lower_bounds = 0.5 ** np.arange(1, _MAX_ZEROS + 2)
    probabilities = np.exp(-load_factors[:, None] * lower_bounds) - np.exp(
        -2 * load_factors[:, None] * lower_bounds
    )
    return probabilities @ lower_bounds / (1 << _MANTISSA_BITS)


_LOADS = np.geomspace(1 / BUCKETS, 2.0**_MAX_ZEROS, 400)
_CELL_WIDTHS = _mean_cell_widths(_LOADS)


def expected_collisions(size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
    """Return the expected number of random register collisions between two disjoint sets."""
    total = size + other_size
    return size * other_size / total * np.interp(total / BUCKETS, _LOADS, _CELL_WIDTHS)


def _popcount(packed: np.ndarray) -> np.ndarray:
    return np.bitwise_count(packed.view(np.uint64)).sum(axis=-1, dtype=np.int32)


def compare_registers(
    registers: np.ndarray, other_registers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of buckets filled in either sketch, and how many of those differ."""
    filled_bits = np.packbits(registers < _DENSIFIED_FLAG, axis=-1) | np.packbits(
        other_registers < _DENSIFIED_FLAG, axis=-1
    )
    return _popcount(filled_bits), _popcount(
        np.minimum(registers, _DENSIFIED_FLAG)
        != np.minimum(other_registers, _DENSIFIED_FLAG)
    )


def estimate_jaccard(
    num_filled: np.ndarray,
    num_differing: np.ndarray,
    size: np.ndarray,
    other_size: np.ndarray,
) -> np.ndarray:
    """Estimate Jaccard similarity as the match rate of filled buckets, corrected for collisions."""
    return (
        num_filled - num_differing - expected_collisions(size, other_size)
    ) / num_filled


def is_candidate_pair(
    threshold: float,
    registers: np.ndarray,
    size: np.ndarray,
    other_registers: np.ndarray,
    other_size: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs of non-empty sets worth verifying. Supports NumPy broadcasting."""
    num_filled, num_differing = compare_registers(registers, other_registers)
    size, other_size = np.broadcast_arrays(size, other_size)
    # The differing bucket count and the size difference are lower bounds on the symmetric difference.
    min_symmetric_diff = np.maximum(num_differing, np.abs(size - other_size))
    is_candidate = (
        min_symmetric_diff
        <= (size + other_size) * ((1 - threshold) / (1 + threshold)) + 1e-6
    )

    estimates = estimate_jaccard(
        *(v[is_candidate] for v in (num_filled, num_differing, size, other_size))
    )
    std_errors = np.sqrt(threshold * (1 - threshold) / num_filled[is_candidate])
    is_candidate[is_candidate] = (
        estimates + 1 / num_filled[is_candidate]
        >= threshold - _STANDARD_ERRORS * std_errors
    )
    return is_candidate
