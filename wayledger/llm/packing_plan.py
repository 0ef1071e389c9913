"""Build a bin-packing plan from a histogram of chunk lengths using linear grouping.

Follows Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + e in linear time"
(1981). The cost depends on the capacity and the number of groups, never on the number of chunks,
because sequences with the same chunk lengths are planned together as one ``Layout``.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from wayledger.llm.arrays import lengths_to_offsets, is_run_start

_MAX_PRICING_ROUNDS = 400
_OPTIMALITY_GAP = 1e-4
_EPSILON = 1e-9


class Layout(NamedTuple):
    """A packing pattern used by ``sequences`` sequences. ``parts`` holds (length, count) pairs."""

    parts: tuple[tuple[int, int], ...]
    sequences: int


def sequence_count(layouts: list[Layout]) -> int:
    return sum(layout.sequences for layout in layouts)


def find_best_plan(
    histogram: np.ndarray, num_groups: int, cutoff_fractions: Sequence[float]
) -> list[Layout]:
    """Try each cutoff between large and small chunks and return the plan with the fewest sequences.

    A high cutoff leaves fewer lengths to round and more chunks to fill gaps with, which suits
    smooth length distributions. A low cutoff is needed when a few hard-to-pack lengths dominate.
    """
    plans = (
        plan_layouts(histogram, num_groups, fraction) for fraction in cutoff_fractions
    )
    return min(plans, key=sequence_count)


def plan_layouts(
    histogram: np.ndarray, num_groups: int, cutoff_fraction: float
) -> list[Layout]:
    """Pack all chunks. ``histogram[n]`` counts the chunks of length ``n``, up to the capacity."""
    capacity = len(histogram) - 1
    large_lengths = np.arange(capacity - 1, int(capacity * cutoff_fraction), -1)
    layouts = list(
        _pack_large_chunks(
            large_lengths,
            lengths_to_offsets(histogram[large_lengths]),
            capacity,
            num_groups,
        )
    )
    remaining = histogram.copy()
    for parts, num_sequences in layouts:
        for length, repeats in parts:
            remaining[length] -= repeats * num_sequences
    return _pack_best_fit_decreasing(layouts, remaining)


def _pack_large_chunks(
    lengths: np.ndarray, rank_offsets: np.ndarray, capacity: int, num_groups: int
) -> Iterator[Layout]:
    """Pack the large chunks, where those of length ``lengths[i]`` start at rank ``rank_offsets[i]``.

    Ranks are split into groups of equal cardinality, and each chunk is rounded up to the longest in
    its group. The few resulting sizes are packed optimally, then replaced by the actual lengths.
    """
    if not (total := int(rank_offsets[-1])):
        return

    def length_at(ranks: np.ndarray) -> np.ndarray:
        return lengths[np.searchsorted(rank_offsets, ranks, side="right") - 1]

    next_rank = np.arange(0, total, -(-total // num_groups))
    next_rank = next_rank[is_run_start(length_at(next_rank))]
    sizes = length_at(next_rank)
    demand = np.diff(next_rank, append=total)

    for configuration, num_sequences in _solve_integer_configurations(
        sizes, demand, capacity
    ):
        slot_ranks = []
        for group in np.repeat(np.arange(len(sizes)), configuration):
            slot_ranks.append(next_rank[group])
            next_rank[group] += num_sequences
        # Each slot takes consecutive ranks; a new layout starts wherever any slot's length changes.
        boundaries = np.unique(
            np.clip(rank_offsets[:, None] - slot_ranks, 0, num_sequences)
        )
        for start, stop in zip(boundaries, boundaries[1:]):
            actual_lengths = length_at(np.array(slot_ranks) + start)
            yield Layout(
                tuple((int(length), 1) for length in actual_lengths), int(stop - start)
            )


def _solve_integer_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Round the LP solution down, then round up wherever enough chunks remain."""
    configurations, solution = _solve_lp_relaxation(sizes, demand, capacity)
    counts = np.zeros(len(sizes), np.int64)
    remaining = demand.copy()
    for target_counts in (np.floor(solution + 1e-6), np.ceil(solution - 1e-6)):
        for index in np.argsort(counts - solution, kind="stable"):
            is_used = configurations[index] > 0
            max_feasible = (remaining[is_used] // configurations[index][is_used]).min()
            increment = max(
                min(int(target_counts[index]) - counts[index], max_feasible), 0
            )
            counts[index] += increment
            remaining -= increment * configurations[index]
    return [
        (configurations[index], int(counts[index])) for index in np.flatnonzero(counts)
    ]


def _solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (chunk counts per size in a sequence) and their fractional usage.

    Minimizes the number of sequences by column generation (Gilmore and Gomory, 1961). Every iterate
    is feasible, so stopping within ``_OPTIMALITY_GAP`` of the lower bound still covers all chunks.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    solution = inverse @ demand
    duals = inverse.sum(axis=0)
    lower_bound = sizes @ demand / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        candidates = _solve_pricing_knapsack(sizes, duals, capacity)
        lower_bound = max(
            lower_bound, solution.sum() / max((candidates @ duals).max(), 1)
        )
        if solution.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        for _ in candidates:
            values = candidates @ duals
            if values[entering := values.argmax()] <= 1 + _EPSILON:
                break
            support = np.flatnonzero(candidates[entering])
            direction = inverse[:, support] @ candidates[entering, support]
            decreasing = np.flatnonzero(direction > 1e-7)
            leaving = decreasing[
                ((solution[decreasing] + _EPSILON) / direction[decreasing]).argmin()
            ]
            step = solution[leaving] / direction[leaving]
            pivot_row = inverse[leaving] / direction[leaving]
            solution = np.maximum(solution - step * direction, 0)
            affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            duals -= (values[entering] - 1) * pivot_row
            basis[leaving], solution[leaving], inverse[leaving] = (
                candidates[entering],
                step,
                pivot_row,
            )
    return basis, solution


def _solve_pricing_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value configuration containing each size by solving an unbounded knapsack."""
    best_value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    min_size = int(sizes.min())
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        residual = capacities[:, None] - sizes
        values = np.where(residual >= 0, best_value[residual] + duals, 0)
        best_value[capacities] = np.maximum(values.max(axis=1), 0)
        choice[capacities] = np.where(
            best_value[capacities] > 0, values.argmax(axis=1), -1
        )

    candidates = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(unfilled := np.flatnonzero(choice[free_space] >= 0)):
        added = choice[free_space[unfilled]]
        candidates[unfilled, added] += 1
        free_space[unfilled] -= sizes[added]
    return candidates


def _pack_best_fit_decreasing(
    layouts: list[Layout], histogram: np.ndarray
) -> list[Layout]:
    """Add each chunk, longest first, to the fullest sequence it fits in, or else to a new one."""
    capacity = len(histogram) - 1
    by_free_space: list[list[Layout]] = [[] for _ in histogram]
    for layout in layouts:
        by_free_space[
            capacity - sum(length * repeats for length, repeats in layout.parts)
        ].append(layout)
    by_free_space[capacity].append(Layout((), int(histogram.sum())))

    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        free_space = length
        while remaining:
            while not by_free_space[free_space]:
                free_space += 1
            parts, num_sequences = by_free_space[free_space].pop()
            repeats = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // repeats)
            if num_filled < num_sequences:
                by_free_space[free_space].append(
                    Layout(parts, num_sequences - num_filled)
                )
            by_free_space[free_space - repeats * length].append(
                Layout((*parts, (length, repeats)), num_filled)
            )
            remaining -= num_filled * repeats
    return [layout for bucket in by_free_space[:capacity] for layout in bucket]
