"""Suffix array, Burrows-Wheeler transform and capped longest common prefix (LCP) array for a block of short strings.

The LCP algorithm follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix
array based on the Burrows-Wheeler transform" (2013).
"""

import numpy as np

from chattrail.llm.common.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from chattrail.llm.common.texts import Texts

_END_SENTINEL = 0


def _build_suffix_array(symbols: np.ndarray, distance_to_end: np.ndarray) -> np.ndarray:
    """Sort all suffixes, comparing each up to the end of its string and breaking ties by position.

    Uses a variant of prefix doubling in which each pass packs as many ranks as fit into one sort key.
    """
    size = len(symbols)
    position_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks, depth = symbols.astype(np.uint64), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = max((64 - position_bits) // rank_bits, 2)
        keys = ranks.copy()
        for shift in range(depth, ranks_per_key * depth, depth):
            keys <<= rank_bits
            keys[:-shift] |= ranks[shift:] * (distance_to_end[:-shift] >= shift)
        if ranks_per_key * rank_bits + position_bits <= 64:
            keys = np.sort(keys << position_bits | positions)
            keys, order = keys >> position_bits, (
                keys & ((1 << position_bits) - 1)
            ).view(np.int64)
        else:
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
        depth *= ranks_per_key
        if depth >= distance_to_end.max():
            return order
        ranks[order] = np.cumsum(run_start_mask(keys), dtype=np.uint64) - 1


class BurrowsWheeler:
    """Burrows-Wheeler transform (BWT) of multiple strings, each terminated by a sentinel treated as unique.

    Row r represents the r-th smallest suffix, which starts at position ``suffixes[r]``. String i starts at
    position ``starts[i]``.
    """

    def __init__(self, strings: Texts) -> None:
        lengths = np.diff(strings.offsets) + 1
        offsets = lengths_to_offsets(lengths)
        size = offsets[-1]
        distance_to_end = np.repeat(offsets[1:] - 1, lengths) - np.arange(size)
        alphabet = np.cumsum(
            np.bincount(strings.data, minlength=256) > 0, dtype=np.uint16
        )
        symbols = np.full(size, _END_SENTINEL, np.uint16)
        symbols[distance_to_end > 0] = alphabet[strings.data]
        self.starts = offsets[:-1]
        self.suffixes = _build_suffix_array(symbols, distance_to_end)

        bwt = symbols[self.suffixes - 1]
        symbol_order = np.argsort(bwt, kind="stable")
        first_column = bwt[symbol_order]
        is_bucket_start = run_start_mask(first_column) | (first_column == _END_SENTINEL)
        self._symbol_offsets = np.append(np.flatnonzero(is_bucket_start), size)
        # For each row, store its LF mapping and the previous and next rows with the same BWT symbol.
        self._extended, self._before, self._after = np.empty((3, size), np.int32)
        self._extended[symbol_order] = np.arange(size)
        self._before[symbol_order] = np.where(
            is_bucket_start, -1, np.roll(symbol_order, 1)
        )
        self._after[symbol_order] = np.where(
            np.roll(is_bucket_start, -1), size, np.roll(symbol_order, -1)
        )

    def _extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map disjoint suffix array intervals to those of all their one-symbol left extensions (backward search)."""
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        first_rows = rows.compress(self._before.take(rows) < np.repeat(starts, widths))
        last_rows = rows.compress(self._after.take(rows) >= np.repeat(ends, widths))
        return (
            np.sort(self._extended.take(first_rows)),
            np.sort(self._extended.take(last_rows)) + 1,
        )

    def common_prefixes(self, max_length: int) -> np.ndarray:
        """Return the LCP length between each row and the previous row, capped at ``max_length``.

        Uses breadth-first search. If the interval of an (n + 1)-symbol string ends where no shorter string's
        interval ended, the LCP at that boundary is n. Only those intervals are extended, so each row is
        resolved once. Rows still unresolved after ``max_length`` levels have an LCP of at least that length.
        """
        lcp = np.full(len(self.suffixes) + 1, max_length, np.int32)
        lcp[[0, -1]] = 0
        starts = self._symbol_offsets[:-1]
        ends = self._symbol_offsets[1:]
        for length in range(max_length):
            is_unresolved = lcp.take(ends) == max_length
            if not is_unresolved.any():
                break
            starts = starts.compress(is_unresolved)
            ends = ends.compress(is_unresolved)
            lcp[ends] = length
            starts, ends = self._extend(starts, ends)
        return lcp[:-1]


def min_owner_per_window(strings: Texts, owners: np.ndarray, length: int) -> np.ndarray:
    """For each ``length``-byte window, in string order, return the minimum owner of the strings containing it."""
    index = BurrowsWheeler(strings)
    sizes = np.diff(strings.offsets)
    is_group_start = index.common_prefixes(length) < length
    group_by_position = np.empty(len(is_group_start), np.int64)
    group_by_position[index.suffixes] = np.cumsum(is_group_start) - 1
    window_groups = group_by_position[concat_ranges(index.starts, sizes - length + 1)]
    min_owners = np.full(len(group_by_position), np.iinfo(np.int64).max)
    np.minimum.at(min_owners, window_groups, np.repeat(owners, sizes - length + 1))
    return min_owners[window_groups]
