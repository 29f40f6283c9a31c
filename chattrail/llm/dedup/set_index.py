"""Exact set similarity join within a single tile.

Index-level and answer-level skipping follow Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact
set similarity join" (2017). A set is represented by its size and the tokens it may share with other sets, rarest
first. Unique tokens are omitted: they would sort first and only shift the positions of the shared tokens.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from chattrail.llm.common.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)


def prefix_lengths(
    sizes: np.ndarray, shared_counts: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return how many of each set's shared tokens must be probed to guarantee a hit with any similar set."""
    return shared_counts + (-sizes * threshold.numerator // threshold.denominator) + 1


def min_required_overlap(total_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap for two sets with a combined size of ``total_size`` to reach ``threshold``."""
    return -(
        -total_size
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


class BlockIndex:
    """Inverted index of prefix tokens, partitioned into blocks by set size and sorted by position within a block.

    All entries in a block require the same overlap with a probe. Once an entry's position is too late in its set
    to reach that overlap, the same holds for all later entries, so the rest of the block is skipped.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> None:
        shared_counts = np.array([len(tokens) for tokens in sets])
        lengths = prefix_lengths(sizes, shared_counts, threshold)
        set_ids = np.repeat(np.arange(len(sets)), lengths)
        positions = concat_ranges(sizes - shared_counts, lengths)
        block_keys = (
            np.concatenate([tokens[:length] for tokens, length in zip(sets, lengths)])
            << 32
            | sizes[set_ids]
        )
        order = np.lexsort((positions, block_keys))
        self._offsets = run_offsets(block_keys[order])
        self._tokens, self._sizes = np.divmod(
            block_keys[order[self._offsets[:-1]]], 1 << 32
        )
        self._entries = parent_indices(self._offsets) << 32 | positions[order]
        self._holders = set_ids[order]
        self._count = len(sets)
        self._threshold = threshold

    def probe(self, tokens: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate sets and, for each, the position in ``tokens`` of the first common token."""
        prefix = tokens[: prefix_lengths(size, len(tokens), self._threshold)]
        first_blocks = self._tokens.searchsorted(prefix)
        block_counts = self._tokens.searchsorted(prefix, "right") - first_blocks
        blocks = concat_ranges(first_blocks, block_counts)
        positions = np.arange(len(prefix)).repeat(block_counts)
        min_overlap = min_required_overlap(size + self._sizes[blocks], self._threshold)
        last_position = np.where(
            len(tokens) - positions >= min_overlap,
            self._sizes[blocks] - min_overlap,
            -1,
        )
        starts = self._offsets[blocks]
        scan_counts = (
            self._entries.searchsorted((blocks << 32) + last_position, "right") - starts
        )
        match_positions = np.full(self._count, len(prefix))
        np.minimum.at(
            match_positions,
            self._holders[concat_ranges(starts, scan_counts)],
            positions.repeat(scan_counts),
        )
        candidates = np.flatnonzero(match_positions < len(prefix))
        return candidates, match_positions[candidates]


class OverlapCounter:
    """Count the overlap between successive probes and all indexed sets.

    If a probe is similar to the previous one, the previous counts are updated incrementally by reading only the
    posting lists of the tokens that differ.
    """

    def __init__(self, sets: Sequence[np.ndarray], vocab_size: int) -> None:
        tokens = np.concatenate(sets)
        self._holders = np.repeat(
            np.arange(len(sets)), [len(token_set) for token_set in sets]
        )[np.argsort(tokens)]
        self._lengths = np.bincount(tokens, minlength=vocab_size)
        self._starts = lengths_to_offsets(self._lengths)
        self._in_last_probe = np.zeros(vocab_size, bool)
        self._last_probe = tokens[:0]
        self._last_answer = np.zeros(len(sets), np.int64)

    def _count(self, tokens: np.ndarray) -> np.ndarray:
        set_ids = self._holders[
            concat_ranges(self._starts[tokens], self._lengths[tokens])
        ]
        return np.bincount(set_ids, minlength=len(self._last_answer))

    def of(self, tokens: np.ndarray) -> np.ndarray:
        added = tokens[~self._in_last_probe[tokens]]
        self._in_last_probe[tokens] = False
        removed = self._last_probe[self._in_last_probe[self._last_probe]]
        self._in_last_probe[removed], self._in_last_probe[tokens] = False, True
        if len(added) + len(removed) < len(tokens):
            overlaps = self._last_answer + self._count(added) - self._count(removed)
        else:
            overlaps = self._count(tokens)
        self._last_probe, self._last_answer = tokens, overlaps
        return overlaps


def find_similar_sets(
    sets: Sequence[np.ndarray],
    sizes: np.ndarray,
    probe_ids: np.ndarray,
    indexed_ids: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each probe id, the ids of its matches, and the probe position of each match's first common token.

    A probe only matches indexed sets with a lower id. Token ids must be contiguous from 0. Probes are sorted by
    their most frequent tokens so that near duplicates are processed consecutively.
    """
    indexed_sets = [sets[set_id] for set_id in indexed_ids]
    index = BlockIndex(indexed_sets, sizes[indexed_ids], threshold)
    overlap_counter = OverlapCounter(
        indexed_sets, max(tokens.max() for tokens in sets) + 1
    )
    for probe_id in sorted(
        probe_ids[probe_ids > indexed_ids[0]],
        key=lambda set_id: sets[set_id][::-1].tobytes(),
    ):
        candidates, match_positions = index.probe(sets[probe_id], sizes[probe_id])
        has_lower_id = indexed_ids[candidates] < probe_id
        if has_lower_id.any():
            min_overlap = min_required_overlap(
                sizes[probe_id] + sizes[indexed_ids[candidates]], threshold
            )
            is_similar = has_lower_id & (
                overlap_counter.of(sets[probe_id])[candidates] >= min_overlap
            )
            yield probe_id, indexed_ids[candidates[is_similar]], match_positions[
                is_similar
            ]
