"""A cutting-stock solver for a histogram of item sizes, using column generation (Gilmore and Gomory, 1961).

Runtime depends only on the bin capacity, not on the number of items.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = dict[int, int]

_EPSILON = 1e-9
_PIVOTS_PER_SIZE = 50


def plan_patterns(
    demand: Mapping[int, int], capacity: int, tolerance: float = 1e-4
) -> list[tuple[Pattern, int]]:
    """Return (pattern, bin count) pairs that exactly satisfy ``demand``.

    A pattern maps each size to the number of items of that size in one bin. The LP solution is rounded down, and the
    few remaining items are packed greedily, largest first.
    """
    if not demand:
        return []
    sizes, quantities = np.array(sorted(demand.items())).T
    patterns, bin_counts = solve_lp_relaxation(sizes, quantities, capacity, tolerance)
    plan, remaining = [], Counter(demand)
    for column, num_bins in zip(patterns.T, bin_counts, strict=True):
        pattern = {
            int(size): int(count)
            for size, count in zip(sizes, column, strict=True)
            if count
        }
        _add_pattern_to_plan(pattern, int(num_bins + 1e-6), remaining, plan)
    while remaining := +remaining:
        pattern, free_space = {}, capacity
        for size in sorted(remaining, reverse=True):
            if count := min(remaining[size], free_space // size):
                pattern[size], free_space = count, free_space - count * size
        _add_pattern_to_plan(pattern, max(remaining.values()), remaining, plan)
    return plan


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns as matrix columns, and fractional bin counts whose total is within ``tolerance`` of optimal.

    Uses the revised simplex method, starting from single-size patterns. Each iteration solves a knapsack problem over
    the dual prices: its solution is the entering pattern, and its value bounds the remaining improvement.
    """
    patterns = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    bin_counts = basis_inverse @ demand
    lower_bound = sizes @ demand / capacity
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        value, pattern = solve_unbounded_knapsack(
            sizes, basis_inverse.sum(axis=0), capacity
        )
        lower_bound = max(lower_bound, bin_counts.sum() / value)
        if bin_counts.sum() <= lower_bound * (1 + tolerance + _EPSILON):
            break
        direction = basis_inverse @ pattern
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[
            np.argmin((bin_counts[candidates] + _EPSILON) / direction[candidates])
        ]
        step = bin_counts[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        bin_counts = np.maximum(bin_counts - step * direction, 0)
        basis_inverse -= np.outer(direction, pivot_row)
        patterns[:, leaving], bin_counts[leaving], basis_inverse[leaving] = (
            pattern,
            step,
            pivot_row,
        )
    return patterns, bin_counts


def solve_unbounded_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Return the maximum total price that fits in ``capacity``, and the item count per size that achieves it.

    Each size may be used any number of times. ``sizes`` must be sorted in ascending order.
    """
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for free_space, num_feasible in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right").tolist()
    ):
        if num_feasible:
            values = (
                best_value[free_space - sizes[:num_feasible]] + prices[:num_feasible]
            )
            best_item = values.argmax()
            if values[best_item] > 0:
                best_value[free_space], last_item[free_space] = (
                    values[best_item],
                    best_item,
                )
    counts = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while last_item[free_space] >= 0:
        counts[last_item[free_space]] += 1
        free_space -= sizes[last_item[free_space]]
    return best_value[capacity], counts


def _add_pattern_to_plan(
    pattern: Pattern, max_bins: int, remaining: Counter, plan: list[tuple[Pattern, int]]
) -> None:
    """Add as many bins of ``pattern`` as ``remaining`` can fill, up to ``max_bins``, and subtract the items used."""
    if num_bins := min(
        max_bins, *(remaining[size] // count for size, count in pattern.items())
    ):
        plan.append((pattern, num_bins))
        remaining.subtract({size: count * num_bins for size, count in pattern.items()})
