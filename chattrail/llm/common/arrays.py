"""Vectorised building blocks for the work inside a task.

Many short lists are held as one flat array plus ``offsets``: list i is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of the list that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    return fresh


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def count_per_list(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(marks), offsets))


def sliding_reduce(combine: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum, or the like, of every ``width`` consecutive values, in about log ``width`` passes."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = combine(values[:-step], values[step:])
        reach += step
    return values


def window_coverage_mask(window_starts: np.ndarray, width: int) -> np.ndarray:
    """Whether each place lies in a window of this width that starts at a marked place."""
    return sliding_reduce(np.logical_or, np.pad(window_starts, (width - 1, 0)), width)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, by the last step of SplitMix64."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hashes of sequences, each lengthened by one more 64-bit value."""
    return splitmix64_finalize(
        hashes.view(np.uint64) * _GOLDEN_RATIO + values.view(np.uint64)
    )


def hash_lists(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each list of 64-bit values. The order within a list matters."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(extend_hashes(concat_ranges(1, lengths), values), out=sums[1:])
    return np.diff(sums[lengths_to_offsets(lengths)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
