"""The linear grouping scheme for bin packing (Fernandez de la Vega and Lueker, 1981).

The planner operates on a histogram of piece lengths and represents identically packed sequences as
one pattern with a count. Time and memory therefore scale with the capacity, not the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Candidate cutoffs for treating a piece as small, as fractions of the capacity.
SMALL_PIECE_THRESHOLDS = 1 / 8, 1 / 5, 1 / 4, 1 / 3
TOLERANCE = 1e-7
PIVOTS_PER_SIZE = 30


class PackingPattern(NamedTuple):
    """A layout of ``(length, times)`` runs used by ``sequences`` sequences, with ``room`` free."""

    room: int
    contents: tuple[tuple[int, int], ...]
    sequences: int


def plan_packing(
    counts: Mapping[int, int], capacity: int, num_groups: int
) -> list[PackingPattern]:
    """Return packing patterns that together hold ``counts[length]`` pieces of each length.

    Large pieces are rounded up within ``num_groups`` groups. The small-piece cutoff trades off the
    configuration LP against gap filling, so each of ``SMALL_PIECE_THRESHOLDS`` is tried.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    plans = (
        _build_plan(counts, capacity, num_groups, threshold * capacity)
        for threshold in SMALL_PIECE_THRESHOLDS
    )
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))


def _build_plan(
    counts: Mapping[int, int], capacity: int, num_groups: int, small_cutoff: float
) -> list[PackingPattern]:
    large_counts = Counter(
        {length: n for length, n in counts.items() if small_cutoff < length < capacity}
    )
    other_counts = Counter(counts) - large_counts
    configurations = (
        _solve_configuration_lp(_round_up_lengths(large_counts, num_groups), capacity)
        if large_counts
        else []
    )
    patterns, unassigned = _assign_pieces_to_slots(
        configurations, large_counts, capacity
    )
    return _best_fit_decreasing(patterns, other_counts + unassigned, capacity)


def _round_up_lengths(counts: Counter, num_groups: int) -> Counter:
    """Split pieces, longest first, into equal-sized groups and round up to each group's maximum."""
    group_size = -(-counts.total() // num_groups)
    rounded = Counter()
    group_remaining = 0
    group_max = 0
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            if not group_remaining:
                group_remaining, group_max = group_size, length
            num_assigned = min(count, group_remaining)
            rounded[group_max] += num_assigned
            count = count - num_assigned
            group_remaining = group_remaining - num_assigned
    return rounded


def _solve_configuration_lp(
    demand: Counter, capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the configuration LP using the simplex method with column generation.

    Returns each configuration's slot sizes and its usage count, rounded down.
    """
    sizes = np.array(list(demand))
    demand_vector = np.array(list(demand.values()), float)
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    for _ in range(PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + TOLERANCE:
            break
        direction = inverse @ entering
        candidate_rows = np.flatnonzero(direction > TOLERANCE)
        leaving = candidate_rows[
            np.argmin(
                (inverse @ demand_vector)[candidate_rows] / direction[candidate_rows]
            )
        ]
        basis[:, leaving] = entering
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving] = pivot_row
    slots = (
        sorted(np.repeat(sizes, column).tolist(), reverse=True) for column in basis.T
    )
    return sorted(
        zip(slots, map(int, inverse @ demand_vector + TOLERANCE)), reverse=True
    )


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack, returning the count of each size that maximizes total price."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        for start in range(size, capacity + 1, size):
            end = min(start + size, capacity + 1)
            candidate_value = best_value[start - size : end - size] + price
            last_item[start:end][candidate_value > best_value[start:end]] = item
            np.maximum(
                best_value[start:end], candidate_value, out=best_value[start:end]
            )
    item_counts = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while (item := last_item[free_space]) >= 0:
        item_counts[item] += 1
        free_space -= sizes[item]
    return item_counts


def _assign_pieces_to_slots(
    configurations: list[tuple[list[int], int]], counts: Counter, capacity: int
) -> tuple[list[PackingPattern], Counter]:
    """Assign pieces to configuration slots, returning the patterns and any unassigned pieces.

    Each slot gets the longest piece that fits in the slot plus the sequence's accumulated slack,
    which recovers most of the capacity lost to rounding up.
    """
    unassigned = counts.copy()
    lengths = sorted(counts)
    patterns = []
    for slots, uses in configurations:
        while uses > 0:
            selected, slack = Counter(), capacity - sum(slots)
            for slot in slots:
                slack += slot
                candidates = reversed(lengths[: bisect_right(lengths, slack)])
                if length := next(
                    (n for n in candidates if unassigned[n] > selected[n]), 0
                ):
                    selected[length] += 1
                    slack -= length
            if not selected:
                break
            num_sequences = min(
                uses,
                *(unassigned[length] // times for length, times in selected.items()),
            )
            patterns.append(
                PackingPattern(slack, tuple(selected.items()), num_sequences)
            )
            uses -= num_sequences
            for length, times in selected.items():
                unassigned[length] -= times * num_sequences
                if not unassigned[length]:
                    lengths.remove(length)
    return patterns, unassigned


def _best_fit_decreasing(
    patterns: list[PackingPattern], counts: Counter, capacity: int
) -> list[PackingPattern]:
    """Add each piece, longest first, to the fullest sequence it fits in, or to a new sequence."""
    patterns = sorted(patterns)
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            index = bisect_left(patterns, length, key=lambda pattern: pattern.room)
            is_new = index == len(patterns)
            free_space, contents, num_available = (
                (capacity, (), count) if is_new else patterns.pop(index)
            )
            times = min(free_space // length, count)
            num_filled = min(num_available, count // times)
            insort(
                patterns,
                PackingPattern(
                    free_space - times * length,
                    (*contents, (length, times)),
                    num_filled,
                ),
            )
            if num_filled < num_available and not is_new:
                insort(
                    patterns,
                    PackingPattern(free_space, contents, num_available - num_filled),
                )
            count -= times * num_filled
    return patterns
