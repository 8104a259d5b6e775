"""Subset-sum solver that selects how many documents of each length fill a token budget."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Tokens reserved for dynamic programming. Bounds the DP table size regardless of the budget.
KNAPSACK_TOKENS = 1 << 17


def _binary_split_counts(
    counts: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[int, int]]:
    """Split each count into chunks of 1, 2, 4, ... and a remainder, which can form any lower count.

    Smaller chunks are yielded first, with lengths in random order to avoid bias towards any length.
    """
    remaining, chunk_size = counts.copy(), 1
    while remaining.any():
        for length_idx in rng.permutation(np.flatnonzero(remaining)).tolist():
            yield length_idx, min(chunk_size, int(remaining[length_idx]))
        remaining = np.maximum(remaining - chunk_size, 0)
        chunk_size = 2 * chunk_size


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return counts, capped by `counts`, with the total length nearest `budget` (lower on ties)."""
    # A total of twice the budget or more is no closer than selecting nothing.
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    last_chunk = np.zeros(len(reachable), np.int32)
    chunks: list[tuple[int, int]] = []
    for length_idx, count in _binary_split_counts(counts, rng):
        if reachable[budget]:
            break
        if (weight := int(lengths[length_idx]) * count) < len(reachable):
            new_totals = (
                np.flatnonzero(reachable[:-weight] > reachable[weight:]) + weight
            )
            reachable[new_totals], last_chunk[new_totals] = True, len(chunks)
            chunks.append((length_idx, count))

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        length_idx, count = chunks[last_chunk[total]]
        selected[length_idx] += count
        total -= lengths[length_idx] * count
    return selected


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return the count to select per length. `lengths` must be distinct, positive and descending.

    All but the last `KNAPSACK_TOKENS` are allocated proportionally to preserve the length
    distribution. Rounding remainders carry to the next length. A bounded knapsack fills the rest.
    """
    total = int(lengths @ counts)
    proportional_budget = max(0, budget - KNAPSACK_TOKENS)
    selected = np.zeros_like(counts)
    cumulative = allocated = 0
    for i, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        cumulative += length * count
        selected[i] = quota = min(
            count, (cumulative * proportional_budget // total - allocated) // length
        )
        allocated += quota * length
    rng = np.random.default_rng(seed)
    return selected + bounded_knapsack(
        lengths, counts - selected, budget - allocated, rng
    )
