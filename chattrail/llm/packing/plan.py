"""Compute a bin packing plan from a histogram of piece lengths.

Uses the linear grouping scheme of Fernandez de la Vega and Lueker, "Bin packing can be solved within
1 + epsilon in linear time" (1981), with configurations from Gilmore and Gomory's column generation (1961).
Identical sequences are represented as one *run*, so time and memory scale with capacity, not corpus size.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
_ACCEPTED_GAP = 5e-4
_ACCEPTED_WASTE = 2e-4
_STEPS_PER_PASS = 100
_EARLY_STOPPING_PATIENCE = 10


class SequenceRun(NamedTuple):
    """A group of ``sequences`` identical sequences, with ``contents`` given as (piece length, count) pairs."""

    contents: tuple[tuple[int, int], ...]
    sequences: int

    @property
    def used(self) -> int:
        return sum(length * repeats for length, repeats in self.contents)


def _take_longest_pieces(
    remaining: Counter[int], limit: int, max_length: int
) -> Iterator[tuple[int, int]]:
    """Remove up to ``limit`` of the longest pieces that fit in ``max_length``, yielding (length, count) pairs."""
    while limit and (
        length := max(
            (length for length in remaining if length <= max_length), default=0
        )
    ):
        count = min(limit, remaining[length])
        limit, remaining[length] = limit - count, remaining[length] - count
        if not remaining[length]:
            del remaining[length]
        yield length, count


def build_linear_groups(
    counts: Mapping[int, int], groups: int
) -> dict[int, Counter[int]]:
    """Sort pieces by length and split them into equal-count groups, each keyed by its maximum length."""
    remaining = Counter(counts)
    grouped = defaultdict(Counter)
    group_size = -(-remaining.total() // groups)
    while remaining:
        max_length = max(remaining)
        grouped[max_length].update(
            dict(_take_longest_pieces(remaining, group_size, max_length))
        )
    return grouped


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Find the highest-value configuration containing each size, solving an unbounded knapsack by dynamic programming."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    for space in range(sizes[0], capacity - sizes[0] + 1):
        num_fitting = sizes.searchsorted(space, "right")
        totals = values[:num_fitting] + best_value[space - sizes[:num_fitting]]
        if totals[item := totals.argmax()] > 0:
            best_value[space], best_item[space] = totals[item], item
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(unfilled := np.flatnonzero(best_item[free_space] >= 0)):
        items = best_item[free_space[unfilled]]
        configurations[unfilled, items] += 1
        free_space[unfilled] -= sizes[items]
    return configurations


def _build_greedy_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> np.ndarray:
    """Build an initial feasible basis: fill each configuration longest first and use it until a size is exhausted."""
    configurations = np.zeros((len(sizes), len(sizes)))
    remaining = demands.copy()
    active = np.arange(len(sizes))
    for configuration in configurations:
        free_space = capacity
        while num_fitting := sizes[active].searchsorted(free_space, "right"):
            configuration[active[num_fitting - 1]], free_space = divmod(
                free_space, sizes[active[num_fitting - 1]]
            )
        nonzero = np.flatnonzero(configuration)
        exhausted = nonzero[np.argmin(remaining[nonzero] / configuration[nonzero])]
        remaining -= configuration * (remaining[exhausted] / configuration[exhausted])
        active = active[active != exhausted]
    return configurations


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a matrix by Gauss-Jordan elimination, since NumPy's multithreaded routine can hang after a fork."""
    augmented = np.hstack([matrix, np.eye(len(matrix))])
    for column in range(len(matrix)):
        pivot = column + np.abs(augmented[column:, column]).argmax()
        pivot_row = augmented[pivot] / augmented[pivot, column]
        augmented[pivot] = augmented[column]
        nonzero_rows = np.flatnonzero(augmented[:, column])
        augmented[nonzero_rows] -= np.outer(augmented[nonzero_rows, column], pivot_row)
        augmented[column] = pivot_row
    return augmented[:, len(matrix) :].copy()


def solve_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation that meets ``demands`` with the fewest sequences. ``sizes`` must be ascending.

    Returns the configurations, one per row as counts per size, and their fractional usage counts. Each pass
    generates new columns and runs simplex pivots on them, keeping the solution feasible throughout. Stops when
    the dual bound shows the result is within ``_ACCEPTED_GAP``, or one sequence, of the optimum, or when the
    total improvement over ``_EARLY_STOPPING_PATIENCE`` consecutive passes is less than a tenth of that tolerance.
    """
    # Perturb the demands slightly, since equal demands cause ties that can make the simplex method cycle.
    perturbed = demands * (1 + 1e-6 * np.random.default_rng(0).random(len(sizes)))
    basis = _build_greedy_configurations(sizes, perturbed, capacity)
    lower_bound = sizes @ demands / capacity
    objectives = []
    while True:
        inverse = _invert_matrix(basis.T)
        primal = np.maximum(inverse @ perturbed, 0)
        duals = inverse.sum(axis=0)
        candidates = _solve_knapsack(sizes, duals, capacity)
        lower_bound = max(lower_bound, duals @ demands / (candidates @ duals).max())
        max_gap = max(_ACCEPTED_GAP * lower_bound, 1)
        objectives.append(primal.sum())
        has_stalled = (
            len(objectives) > _EARLY_STOPPING_PATIENCE
            and not objectives[-1 - _EARLY_STOPPING_PATIENCE] - objectives[-1]
            >= max_gap / 10
        )
        if objectives[-1] - lower_bound <= max_gap or has_stalled:
            return basis.astype(int), np.maximum(inverse @ demands, 0)
        for _ in range(_STEPS_PER_PASS):
            gains = candidates @ duals - 1
            if gains.max() < _TOLERANCE:
                break
            entering = candidates[gains.argmax()]
            nonzero = np.flatnonzero(entering)
            direction = inverse[:, nonzero] @ entering[nonzero]
            positive_rows = np.flatnonzero(direction > _TOLERANCE)
            nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            leaving = positive_rows[
                np.argmin(primal[positive_rows] / direction[positive_rows])
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            step = primal[leaving] / direction[leaving]
            inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            primal = np.maximum(primal - step * direction, 0)
            inverse[leaving], primal[leaving], basis[leaving] = (
                pivot_row,
                step,
                entering,
            )
            duals -= gains.max() * pivot_row


def fill_rounded_slots(
    slot_sizes: list[int], num_sequences: int, remaining: Counter[int], capacity: int
) -> list[SequenceRun]:
    """Fill the rounded-up slots of ``num_sequences`` sequences with actual pieces taken from ``remaining``.

    Each slot takes the longest piece that fits after reserving space for the unfilled slots. Space lost to
    rounding therefore carries over to the next slot instead of leaving a gap that no small piece can fill.
    """
    runs, reserved = [SequenceRun((), num_sequences)], sum(slot_sizes)
    for slot_size in slot_sizes:
        pending, runs, reserved = runs, [], reserved - slot_size
        for run in pending:
            assigned = dict(
                _take_longest_pieces(
                    remaining, run.sequences, capacity - reserved - run.used
                )
            )
            runs += (
                SequenceRun((*run.contents, (length, 1)), count)
                for length, count in assigned.items()
            )
            if unfilled := run.sequences - sum(assigned.values()):
                runs.append(SequenceRun(run.contents, unfilled))
    return [run for run in runs if run.contents]


def _pack_large_pieces(
    remaining: Counter[int], capacity: int, groups: int
) -> list[SequenceRun]:
    """Pack rounded sizes, then fill the slots with actual pieces. Leftovers from fractional sequences stay in ``remaining``."""
    grouped = build_linear_groups(remaining, groups)
    sizes = np.array(sorted(grouped))
    demands = np.array([grouped[size].total() for size in sizes], float)
    layouts = [
        (np.repeat(sizes, configuration)[::-1].tolist(), int(count + 1e-6))
        for configuration, count in zip(*solve_configurations(sizes, demands, capacity))
    ]
    return [
        run
        for slot_sizes, count in sorted(layouts, reverse=True)
        for run in fill_rounded_slots(slot_sizes, count, remaining, capacity)
    ]


def pack_best_fit_decreasing(
    runs: list[SequenceRun], counts: Mapping[int, int], capacity: int
) -> list[SequenceRun]:
    """Add each piece, longest first, to the fullest sequence it fits in, starting a new sequence if there is none."""
    runs_by_free_space = [[] for _ in range(capacity + 1)]
    for run in runs:
        runs_by_free_space[capacity - run.used].append(run)
    for length, remaining in sorted(counts.items(), reverse=True):
        free_space = length
        while remaining:
            while free_space < capacity and not runs_by_free_space[free_space]:
                free_space += 1
            run = (
                runs_by_free_space[free_space].pop()
                if runs_by_free_space[free_space]
                else SequenceRun((), remaining)
            )
            repeats = min(free_space // length, remaining)
            filled = min(run.sequences, remaining // repeats)
            runs_by_free_space[free_space - repeats * length].append(
                SequenceRun((*run.contents, (length, repeats)), filled)
            )
            if run.contents and filled < run.sequences:
                runs_by_free_space[free_space].append(
                    SequenceRun(run.contents, run.sequences - filled)
                )
            remaining -= filled * repeats
    return [run for bucket in runs_by_free_space for run in bucket]


def count_sequences(runs: list[SequenceRun]) -> int:
    return sum(run.sequences for run in runs)


def plan_packing(
    counts: Mapping[int, int],
    capacity: int,
    groups: int = 400,
    small_piece_ratio: float = 1 / 8,
) -> list[SequenceRun]:
    """Return sequence runs that contain exactly ``counts[length]`` pieces of each length.

    Pieces longer than ``small_piece_ratio * capacity`` are split into ``groups`` groups and rounded up, which
    wastes at most one sequence per ``groups`` such pieces. Small pieces and the few left over from fractional
    sequences fill the gaps. Half the group count is tried first because it solves faster and more accurately,
    and the plan with the fewest sequences is returned.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    large_counts = Counter(
        {
            length: n
            for length, n in counts.items()
            if small_piece_ratio * capacity < length < capacity
        }
    )
    other_counts = Counter(counts) - large_counts
    plans = []
    lower_bound = -(-sum(length * n for length, n in counts.items()) // capacity)
    for group_count in ((groups + 1) // 2, groups):
        remaining = large_counts.copy()
        runs = _pack_large_pieces(remaining, capacity, group_count) if remaining else []
        plans.append(pack_best_fit_decreasing(runs, other_counts + remaining, capacity))
        if count_sequences(plans[-1]) <= lower_bound * (1 + _ACCEPTED_WASTE):
            break
    return min(plans, key=count_sequences)
