"""Plan sequence packing from a length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

1. Sort the large lengths into groups of equal cardinality and round each up to its group's maximum.
2. Solve a linear programme to choose how many times to use each configuration of the rounded sizes.
3. Replace the rounded sizes with actual lengths, reclaiming the unused capacity.
4. Pack the remaining pieces, mostly small ones, using best-fit decreasing.

Sequences with identical layouts are planned together, so runtime and plan size scale with capacity, not corpus size.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np

NUM_SIZE_GROUPS = 512
SMALL_PIECE_RATIO = 0.3

# Among plans with the same sequence count, prefer tightly packed sequences: small pieces fit a few large gaps better.
_TIGHTNESS_BONUS = 0.01
_TOLERANCE = 1e-7


class Layout(NamedTuple):
    """A group of `count` sequences, each with the same (length, copies) pairs and `room` tokens of free capacity."""

    room: int
    count: int
    contents: tuple[tuple[int, int], ...] = ()

    def holding(self, length: int, copies: int, count: int) -> "Layout":
        return Layout(
            self.room - length * copies, count, (*self.contents, (length, copies))
        )


def plan_layouts(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = NUM_SIZE_GROUPS,
    small_share: float = SMALL_PIECE_RATIO,
) -> list[Layout]:
    """Return layouts with exactly one slot for each piece in `histogram`, which maps length to piece count.

    Lengths up to `small_share` of the capacity are treated as small. Increasing `groups` reduces rounding error but
    makes planning slower.
    """
    large_counts = {
        length: count
        for length, count in histogram.items()
        if capacity * small_share < length < capacity
    }
    size_groups = _apply_linear_grouping(large_counts, groups)
    sizes = np.array(list(size_groups), int)
    demand = np.array(
        [length_counts.total() for length_counts in size_groups.values()], float
    )
    layouts = []
    for configuration, count in _optimise_configurations(sizes, demand, capacity):
        config_layouts = [Layout(capacity, count)]
        for size in configuration:
            config_layouts = [
                filled
                for layout in config_layouts
                for filled in _assign_actual_lengths(layout, size_groups[size])
            ]
        layouts += [layout for layout in config_layouts if layout.contents]
    unassigned_counts = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_counts
        }
    )
    for length_counts in size_groups.values():
        unassigned_counts.update(length_counts)
    return _pack_best_fit(layouts, unassigned_counts, capacity)


def _apply_linear_grouping(
    histogram: Mapping[int, int], groups: int
) -> dict[int, Counter]:
    """Map each rounded size to the counts of its actual lengths. Groups that round to the same size are merged."""
    cardinality = math.ceil(sum(histogram.values()) / groups)
    size_groups = defaultdict(Counter)
    rounded_size = 0
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_size, free_slots = length, cardinality
            num_assigned = min(count, free_slots)
            size_groups[rounded_size][length] += num_assigned
            count = count - num_assigned
            free_slots = free_slots - num_assigned
    return dict(size_groups)


def _optimise_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[list[int], int]]:
    """Return the configurations of an optimal fractional packing, with their counts rounded down.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961).
    """
    if not len(sizes):
        return []
    cost_by_fill = 1 - _TIGHTNESS_BONUS * np.linspace(0, 1, capacity + 1) ** 2
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands: equal values tie in the ratio test, which could make the simplex method cycle.
    perturbed_demand = demand / demand.max() + np.random.default_rng(0).uniform(
        1e-7, 1e-6, len(sizes)
    )
    while True:
        entering = _find_best_configuration(
            sizes, cost_by_fill[basis @ sizes] @ basis_inverse, cost_by_fill
        )
        if entering is None:
            break
        direction = basis_inverse @ entering
        candidate_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidate_rows[
            np.argmin(
                basis_inverse[candidate_rows]
                @ perturbed_demand
                / direction[candidate_rows]
            )
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving], basis[leaving] = pivot_row, entering
    counts = np.floor(basis_inverse @ demand + 1e-6)
    return [
        (np.repeat(sizes, copies).tolist(), int(count))
        for copies, count in zip(basis, counts)
        if count > 0
    ]


def _find_best_configuration(
    sizes: np.ndarray, dual_prices: np.ndarray, cost_by_fill: np.ndarray
) -> np.ndarray | None:
    """Solve the pricing subproblem as an unbounded knapsack over exact fill levels.

    Returns the copies of each size in the configuration with the most negative reduced cost, or None if no
    configuration improves the objective.
    """
    capacity = len(cost_by_fill) - 1
    min_size = sizes.min()
    padded_values = np.full(2 * capacity + 1, -np.inf)
    value_by_fill = padded_values[capacity:]
    value_by_fill[0] = 0
    for start in range(min_size, capacity + 1, min_size):
        block_size = min(min_size, capacity + 1 - start)
        prev_values = np.lib.stride_tricks.sliding_window_view(
            padded_values, block_size
        )[capacity + start - sizes]
        value_by_fill[start : start + block_size] = (
            prev_values + dual_prices[:, None]
        ).max(axis=0)
    fill = np.argmax(value_by_fill - cost_by_fill)
    if value_by_fill[fill] - cost_by_fill[fill] < _TOLERANCE:
        return None
    copies = np.zeros(len(sizes), int)
    while fill:
        size_index = np.argmax(padded_values[capacity + fill - sizes] + dual_prices)
        copies[size_index] += 1
        fill -= sizes[size_index]
    return copies


def _assign_actual_lengths(layout: Layout, length_counts: Counter) -> Iterator[Layout]:
    """Assign one available piece to each sequence of `layout`, decrementing `length_counts` in place."""
    num_unfilled = layout.count
    for length, available in length_counts.items():
        if num_assigned := min(num_unfilled, available):
            length_counts[length] -= num_assigned
            num_unfilled -= num_assigned
            yield layout.holding(length, 1, num_assigned)
    if num_unfilled:
        yield layout._replace(count=num_unfilled)


def _pack_best_fit(
    layouts: list[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Pack pieces by best-fit decreasing, assigning each to the fullest sequence that can hold it.

    That sequence remains the best fit until it runs out of space, so pieces of equal length are assigned in bulk.
    """
    layouts = sorted(layouts)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_index = bisect_left(layouts, length, key=attrgetter("room"))
            layout = (
                layouts.pop(best_index)
                if best_index < len(layouts)
                else Layout(capacity, remaining)
            )
            copies = min(layout.room // length, remaining)
            num_sequences = min(layout.count, remaining // copies)
            insort(layouts, layout.holding(length, copies, num_sequences))
            if layout.contents and num_sequences < layout.count:
                insort(layouts, layout._replace(count=layout.count - num_sequences))
            remaining -= copies * num_sequences
    return layouts
