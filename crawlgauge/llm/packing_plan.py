"""Plan a bin packing from a histogram of item lengths, using linear grouping.

This is the scheme of Fernandez de la Vega and Lueker (1981):

1. Large items are sorted into groups of equal cardinality and rounded up to their group's maximum.
2. With few distinct sizes left, a linear programme finds how often to use each bin configuration.
3. The actual items replace the rounded ones, which frees a little capacity.
4. Small items, and the few large ones left by rounding down the LP solution, are added by best fit.

Identical sequences are represented as one run with a count. The plan's size and cost thus depend
only on the capacity, not on the number of items.
"""

import bisect
import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

TOLERANCE = 1e-9

# Simplex converges well within this many pivots per size. Every iterate is a feasible packing.
MAX_PIVOTS_PER_SIZE = 50


class Run(NamedTuple):
    """A group of ``count`` identical sequences, each with ``room`` remaining capacity.

    ``contents`` holds ``(length, items per sequence)`` pairs.
    """

    room: int
    count: int
    contents: tuple[tuple[int, int], ...] = ()

    def plus(self, length: int, n_items: int, count: int) -> "Run":
        return Run(
            self.room - length * n_items, count, (*self.contents, (length, n_items))
        )


def plan_packing(
    histogram: Mapping[int, int], capacity: int, large_fraction: float, n_groups: int
) -> list[Run]:
    """Return runs that pack every item in the histogram exactly once.

    Items longer than ``large_fraction * capacity`` count as large and form ``n_groups`` groups.
    """
    large = {
        length: n
        for length, n in histogram.items()
        if length > large_fraction * capacity
    }
    queues = _group_by_rounded_size(large, n_groups)
    demand = {size: sum(n for _, n in queue) for size, queue in queues.items()}
    runs = [
        run
        for sizes, count in _solve_configuration_lp(demand, capacity)
        for run in _fill_sequences(sizes, count, queues, capacity)
    ]
    remaining = Counter(
        {length: n for length, n in histogram.items() if length not in large}
    )
    for queue in queues.values():
        for length, n in queue:
            remaining[length] += n
    return best_fit(remaining, capacity, runs)


def best_fit(histogram: Mapping[int, int], capacity: int, runs: list[Run]) -> list[Run]:
    """Apply best-fit decreasing: place each item, longest first, in the fullest sequence it fits."""
    runs = sorted(runs)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect.bisect_left(runs, (length,))
            run = runs.pop(index) if index < len(runs) else Run(capacity, remaining)
            per_sequence = min(run.room // length, remaining)
            count = min(run.count, remaining // per_sequence)
            remaining -= per_sequence * count
            bisect.insort(runs, run.plus(length, per_sequence, count))
            if run.contents and count < run.count:
                bisect.insort(runs, run._replace(count=run.count - count))
    return runs


def _group_by_rounded_size(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, deque]:
    """Map each rounded size to a queue of its items' ``[length, count]`` pairs, longest first."""
    per_group = -(-sum(histogram.values()) // n_groups)
    queues = defaultdict(deque)
    size = free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        if n_in_current_group := min(count, free_slots):
            queues[size].append([length, n_in_current_group])
            free_slots -= n_in_current_group
        if overflow := count - n_in_current_group:
            size, free_slots = length, -overflow % per_group
            queues[size].append([length, overflow])
    return queues


def _solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield bin configurations as ``(sizes, count)``, without exceeding the demand for any size.

    Minimises the number of sequences using the simplex method with column generation (Gilmore and
    Gomory, 1961), then rounds the fractional solution down.
    """
    if not demand:
        return
    sizes = np.array(list(demand))
    unmet = np.array(list(demand.values()))
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    solution = inverse @ unmet
    for _ in range(MAX_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + TOLERANCE:
            break
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > TOLERANCE)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        row = inverse[leaving] / direction[leaving]
        step = solution[leaving] / direction[leaving]
        inverse -= np.outer(direction, row)
        solution = np.maximum(solution - step * direction, 0)
        basis[leaving], inverse[leaving], solution[leaving] = entering, row, step

    for config, usage in zip(basis, solution):
        count = min(
            math.floor(usage + 1e-6),
            *(unmet[config > 0] // config[config > 0]).tolist(),
        )
        if count:
            unmet -= count * config
            yield np.repeat(sizes, config).tolist(), count


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack: return the count of each size that maximises total price."""
    # ``value[c]`` is the best price within capacity ``c``; negative indices hit the -inf padding.
    value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    choice = np.zeros(capacity + 1, int)
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        totals = value[capacities[:, None] - sizes] + prices
        choice[capacities], value[capacities] = totals.argmax(axis=1), totals.max(
            axis=1, initial=0
        )

    counts, remaining = np.zeros_like(sizes), capacity
    while value[remaining] > 0:
        counts[choice[remaining]] += 1
        remaining -= sizes[choice[remaining]]
    return counts


def _fill_sequences(
    sizes: list[int], count: int, queues: dict[int, deque], capacity: int
) -> list[Run]:
    """Fill each slot of ``count`` sequences with actual items, consuming them from ``queues``."""
    runs = [Run(capacity, count)]
    for size in sizes:
        queue, filled = queues[size], []
        for run in runs:
            remaining = run.count
            while remaining:
                length, available = queue[0]
                taken = min(remaining, available)
                filled.append(run.plus(length, 1, taken))
                remaining -= taken
                queue[0][1] -= taken
                if taken == available:
                    queue.popleft()
        runs = filled
    return runs
