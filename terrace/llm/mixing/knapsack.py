"""Choose how many documents of each length to select to fill a source's token budget."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Tokens of each budget reserved for dynamic programming. Limiting this keeps the DP table small.
_FITTED_TOKENS = 2**15

# Documents are repeated unevenly only if even repetition misses the budget by more than this fraction.
_TOLERANCE = 0.001


def fit_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    max_epochs: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return how many copies to select per length to best match the budget, given ``counts`` documents of each.

    Select every document for as many full epochs as fit, then a subset once more. If the source has too
    few documents for any subset to get close, each may be selected 0 to ``max_epochs`` times instead.
    """
    epochs, remainder = divmod(budget, int(lengths @ counts))
    even = epochs * counts + _fit_subset(lengths, counts, remainder, rng)
    if abs(even @ lengths - budget) <= _TOLERANCE * budget:
        return even
    uneven = _fit_subset(lengths, max_epochs * counts, budget, rng)
    return min(even, uneven, key=lambda selected: abs(selected @ lengths - budget))


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select up to ``counts`` of each length so the total is closest to the budget, preferring earlier entries.

    Reachable sums are tracked in an integer bitset. Each item is recorded with the sums it first made
    reachable, and the selection is reconstructed by backtracking through those records.
    """
    # A sum above twice the budget is a worse fit than the empty selection.
    sum_mask = (2 << 2 * budget) - 1
    reachable = 1
    history = []
    for idx, quantity in _binary_split_counts(
        np.minimum(counts, 2 * budget // lengths)
    ):
        if reachable >> budget & 1:
            break
        tokens = quantity * int(lengths[idx])
        if new_sums := (reachable << tokens) & sum_mask & ~reachable:
            history.append((idx, quantity, tokens, new_sums))
            reachable |= new_sums

    below = reachable & ((2 << budget) - 1)
    above = reachable >> budget
    nearest = [
        below.bit_length() - 1,
        *([budget + (above & -above).bit_length() - 1] if above else []),
    ]
    total = min(nearest, key=lambda tokens: abs(tokens - budget))
    selected = np.zeros(len(lengths), np.int64)
    for idx, quantity, tokens, new_sums in reversed(history):
        if new_sums >> total & 1:
            selected[idx] += quantity
            total -= tokens
    return selected


def _fit_subset(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    selected = _proportional_share(
        lengths, counts, max(budget - _FITTED_TOKENS, 0), rng
    )
    order = rng.permutation(len(lengths))
    selected[order] += bounded_knapsack(
        lengths[order], (counts - selected)[order], budget - int(selected @ lengths)
    )
    return selected


def _proportional_share(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select the same fraction of each length within the budget, carrying rounding error over to shorter lengths."""
    fraction = budget / int(lengths @ counts)
    selected = np.zeros(len(lengths), np.int64)
    carry = 0.0
    for idx in np.argsort(-lengths):
        length = int(lengths[idx])
        count = int(counts[idx])
        carry += fraction * length * count
        selected[idx] = quantity = max(
            0, min(int(carry / length + rng.random()), count, budget // length)
        )
        carry -= quantity * length
        budget -= quantity * length
    return selected


def _binary_split_counts(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split each count into 1, 2, 4, ... plus a remainder, so every number up to the count is a subset sum."""
    for idx, count in enumerate(counts.tolist()):
        quantity = 1
        while count:
            yield idx, quantity
            count -= quantity
            quantity = min(2 * quantity, count)
