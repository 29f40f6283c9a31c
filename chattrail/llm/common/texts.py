"""A batch of texts stored as one UTF-8 byte array, with word tokenization and shingling."""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from chattrail.llm.common.arrays import (
    extend_hashes,
    hash_lists,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    combine_chunks,
)

_CACHE_FRIENDLY_BYTES = 1 << 18


class WordSpans(NamedTuple):
    """Byte ranges and hashes of words split on ASCII whitespace. ``offsets`` groups the words by text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and per-text offsets of all ``size``-word shingles.

        A text with at least one word but fewer than ``size`` produces a single shingle.
        """
        word_counts = np.diff(self.offsets)
        padded_offsets = lengths_to_offsets(word_counts + size - 1)
        padded_hashes = np.zeros(padded_offsets[-1] + size - 1, np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = self.hashes
        hashes = padded_hashes[: padded_offsets[-1]]
        for shift in range(1, size):
            hashes = extend_hashes(
                hashes, padded_hashes[shift : shift + padded_offsets[-1]]
            )
        shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
        return hashes[
            concat_ranges(padded_offsets[:-1], shingle_counts)
        ], lengths_to_offsets(shingle_counts)


class Texts(NamedTuple):
    """A batch of texts in a contiguous byte buffer. Text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of an Arrow string or binary column, treating nulls as empty texts."""
        array = combine_chunks(column.cast(pa.large_binary()).fill_null(b""))
        if not len(array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def is_valid_utf8(self) -> bool:
        try:
            self.to_arrow().cast(pa.string())
        except pa.ArrowInvalid:
            return False
        return True

    def between(self, start: int, stop: int) -> "Texts":
        """Return the texts from index ``start`` (inclusive) to ``stop`` (exclusive)."""
        offsets = self.offsets[start : stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def parts(self, chunk_bytes: int = _CACHE_FRIENDLY_BYTES) -> Iterator["Texts"]:
        """Yield whole texts, in order, in chunks of about ``chunk_bytes`` to limit the size of temporary arrays."""
        return (
            self.between(start, stop)
            for start, stop in pairwise(run_offsets(self.offsets[:-1] // chunk_bytes))
        )

    def eights(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64."""
        return np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range."""
        counts = (ends - starts + 7) >> 3
        positions = np.repeat(starts, counts) + 8 * concat_ranges(0, counts)
        excess_bits = 8 * np.maximum(positions + 8 - np.repeat(ends, counts), 0)
        return extend_hashes(
            hash_lists(self.eights()[positions] << excess_bits.view(np.uint64), counts),
            ends - starts,
        )

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> "Texts":
        """Copy short, possibly overlapping byte ranges into a new batch."""
        width = lengths.max(initial=1)
        windows = sliding_window_view(np.pad(self.data, (0, width)), width)[starts]
        return Texts(
            windows[np.arange(width) < lengths[:, None]], lengths_to_offsets(lengths)
        )

    def in_range(self, min_char: str, max_char: str) -> np.ndarray:
        """Return a mask of the bytes in the given inclusive ASCII range."""
        return (self.data >= ord(min_char)) & (self.data <= ord(max_char))

    def among(self, characters: bytes) -> np.ndarray:
        return reduce(
            np.logical_or, (self.data == character for character in characters)
        )

    def in_word(self) -> np.ndarray:
        return ~(self.among(b" ") | self.in_range("\t", "\r"))

    def lower_case(self) -> "Texts":
        """Return the texts with only ASCII letters converted to lowercase."""
        return Texts(
            self.data + self.in_range("A", "Z") * np.uint8(ord("a") - ord("A")),
            self.offsets,
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, ends and per-text offsets of maximal True runs in ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def words(self) -> WordSpans:
        starts, ends, offsets = self.runs(self.in_word())
        return WordSpans(starts, ends, self.hashes(starts, ends), offsets)
