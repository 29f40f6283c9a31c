"""Exact substring deduplication: use suffix arrays to remove long byte strings found in an earlier document.

A suffix array of the whole corpus does not fit in memory, so the corpus is partitioned by content. A *window*
is a substring of the minimum length, and its *anchor* is its minimizer: the smallest hash among its substrings
of about half that length. Identical windows share an anchor, and adjacent windows usually do, so each run of
them is shuffled to its anchor's bucket as one short *fragment*. Each bucket builds Burrows-Wheeler transforms
of its fragments and finds duplicate windows by interval expansion. Hashes are used only for partitioning, so
collisions cannot cause false matches.

Three optimizations reduce shuffle size and skew:

- fragments whose anchor occurs only once in the corpus cannot match and are filtered out before the shuffle;
- fragments are deduplicated within each shard, and these *local duplicates* reuse the first occurrence's result;
- fragments with a hot anchor are split into single windows, each partitioned by a hash of all its bytes.
"""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chattrail.llm.common.arrays import (
    to_list_array,
    extend_hashes,
    window_coverage_mask,
    splitmix64_finalize,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    run_start_mask,
    sliding_reduce,
)
from chattrail.llm.common.frames import WIDE_ROW_WRITE_OPTIONS
from chattrail.llm.common.shards import (
    SHARD_BYTES,
    KeyFrequencies,
    Shard,
    Shards,
    pack_bundles,
    unpack_bundles,
)
from chattrail.llm.common.texts import Texts
from chattrail.llm.dedup.bwt import min_owner_per_window
from chattrail.workspace import RollingCheckpoint

# Positions are byte offsets within a shard. ``source`` is the offset of a fragment's first occurrence there.
_RUNS_SCHEMA = (
    "shard int, bucket int, start array<int>, windows array<int>, source array<int>"
)
_FRAGMENTS_SCHEMA = (
    f"{_RUNS_SCHEMA}, owner array<bigint>, anchor array<int>, bytes array<binary>"
)
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"

_LOCAL_DUPLICATES_BUCKET = -1
_EXTERNAL_SOURCE = -1
_HASH_BATCH_SIZE = 1 << 14
_BLOCK_BYTES = 60_000


class _Fragments(NamedTuple):
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def where(self, mask: np.ndarray) -> "_Fragments":
        return _Fragments(*(column[mask] for column in self))

    def divided(self, max_windows: int) -> "_Fragments":
        """Split the fragments so that each has at most ``max_windows`` windows."""
        num_splits = -(-self.windows // max_windows)
        split_offsets = concat_ranges(0, num_splits) * max_windows
        starts, windows, anchors = (np.repeat(column, num_splits) for column in self)
        return _Fragments(
            starts + split_offsets,
            np.minimum(windows - split_offsets, max_windows),
            anchors,
        )


def _build_fragments(texts: Texts, length: int) -> _Fragments:
    """Group each text's consecutive windows with the same anchor into fragments."""
    ngram_size = max(8, length // 2 - 1)
    ngrams_per_window = length - ngram_size + 1
    uint64_words = texts.eights()
    anchor_starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for batch_start in range(0, len(uint64_words) - length + 1, _HASH_BATCH_SIZE):
        batch = uint64_words[
            batch_start : batch_start + _HASH_BATCH_SIZE + length - 1
        ].copy()
        hashes = splitmix64_finalize(batch[ngram_size - 8 : -7])
        for shift in range(0, ngram_size - 8, 8):
            hashes = extend_hashes(hashes, batch[shift : shift + len(hashes)])
        minimizers = sliding_reduce(np.minimum, hashes, ngrams_per_window)
        run_starts = np.flatnonzero(run_start_mask(minimizers))
        anchor_starts.append(batch_start + run_starts)
        anchors.append(splitmix64_finalize(minimizers[run_starts]))
    anchor_starts = np.concatenate(anchor_starts)
    anchors = np.concatenate(anchors)

    stops = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
    boundaries = np.sort(
        np.concatenate([anchor_starts, texts.offsets, stops]), kind="stable"
    )
    boundaries = boundaries[run_start_mask(boundaries)]
    within_text = (
        boundaries[:-1]
        < stops[np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1]
    )
    starts = boundaries[:-1][within_text]
    windows = np.diff(boundaries)[within_text]
    return _Fragments(
        starts, windows, anchors[np.searchsorted(anchor_starts, starts, "right") - 1]
    ).divided(ngrams_per_window)


def _doc_ids_at(shard: Shard, positions: np.ndarray) -> np.ndarray:
    return shard.docs.field("id").to_numpy()[
        np.searchsorted(shard.texts.offsets, positions, "right") - 1
    ]


def _bucket_fragments(
    shard: Shard,
    frequencies: KeyFrequencies,
    length: int,
    buckets: int,
    hot_anchor: int,
) -> pa.Table:
    """Bundle a shard's candidate fragments by bucket, with a separate bundle for local duplicates."""

    def to_bundles(
        fragments: _Fragments,
        bucket_ids: np.ndarray,
        sources: np.ndarray,
        sizes: np.ndarray,
    ) -> pa.Table:
        columns = {
            "start": fragments.starts.astype(np.int32),
            "windows": fragments.windows.astype(np.int32),
            "source": sources.astype(np.int32),
            "owner": _doc_ids_at(shard, fragments.starts),
            "anchor": fragments.anchors.astype(np.int32),
            "bytes": shard.texts.excerpts(fragments.starts, sizes).to_arrow(),
        }
        return pack_bundles(shard.number, bucket_ids, columns)

    def bucket_by_anchor(candidates: _Fragments) -> pa.Table:
        return to_bundles(
            candidates,
            (candidates.anchors >> 32) % buckets,
            candidates.starts,
            candidates.windows + length - 1,
        )

    fragments = _build_fragments(shard.texts, length)
    anchor_counts = frequencies.of(fragments.anchors)
    fragments, is_hot = (
        fragments.where(anchor_counts > 1),
        anchor_counts[anchor_counts > 1] > hot_anchor,
    )
    content = shard.texts.excerpts(
        fragments.starts, fragments.windows + length - 1
    ).to_arrow()
    codes = content.dictionary_encode().indices.to_numpy()
    is_first = run_start_mask(np.maximum.accumulate(codes))
    local_duplicates = fragments.where(~is_first)
    sources = fragments.starts[is_first][codes[~is_first]]
    hot_windows = fragments.where(is_first & is_hot).divided(1)
    return pa.concat_tables(
        [
            bucket_by_anchor(fragments.where(is_first & ~is_hot)),
            bucket_by_anchor(
                hot_windows._replace(
                    anchors=shard.texts.hashes(
                        hot_windows.starts, hot_windows.starts + length
                    )
                )
            ),
            to_bundles(
                local_duplicates,
                np.full(len(sources), _LOCAL_DUPLICATES_BUCKET),
                sources,
                np.zeros_like(sources),
            ),
        ]
    )


def _match_fragments(bundles: pa.Table, length: int) -> pa.Table:
    """Return the runs of windows in this bucket that occur in an earlier document, bundled by shard."""
    fragments = unpack_bundles(bundles)
    shard, start, owner, anchor = (
        fragments[name].to_numpy() for name in ("shard", "start", "owner", "anchor")
    )
    anchor_order = np.argsort(anchor)
    encoded = fragments["bytes"].take(anchor_order).dictionary_encode()
    strings = Texts.of(encoded.dictionary)
    codes = np.empty(len(anchor), np.int64)
    codes[anchor_order] = encoded.indices.to_numpy()
    anchors, owners = np.full((2, len(encoded.dictionary)), np.iinfo(np.int64).max)
    anchors[codes] = anchor
    np.minimum.at(owners, codes, owner)

    group_offsets = run_offsets(anchors)
    block_offsets = group_offsets[
        run_offsets(strings.offsets[group_offsets[:-1]] // _BLOCK_BYTES)
    ]
    min_owners = np.concatenate(
        [
            min_owner_per_window(strings.between(a, b), owners[a:b], length)
            for a, b in pairwise(block_offsets)
        ]
    )

    windows_per_string = np.diff(strings.offsets) - length + 1
    windows = windows_per_string[codes]
    is_duplicate = min_owners[
        concat_ranges(lengths_to_offsets(windows_per_string)[codes], windows)
    ] < np.repeat(owner, windows)
    positions = concat_ranges((shard.astype(np.int64) << 32) + start, windows)[
        is_duplicate
    ]
    run_bounds = run_offsets(positions - np.arange(len(positions)))
    run_starts = positions[run_bounds[:-1]]
    columns = {
        "start": run_starts,
        "windows": np.diff(run_bounds),
        "source": np.full(len(run_starts), _EXTERNAL_SOURCE),
    }
    return pack_bundles(
        run_starts >> 32,
        bundles["bucket"][0].as_py(),
        {k: v.astype(np.int32) for k, v in columns.items()},
    )


def _cut(shard: Shard, matches: pa.Table, length: int) -> pa.Table:
    """Propagate bucket matches to local duplicates and remove the duplicate spans from a shard's texts."""
    data, offsets = shard.texts
    runs = unpack_bundles(matches)
    start, windows, source = (
        runs[name].to_numpy() for name in ("start", "windows", "source")
    )
    is_duplicate = np.zeros(len(data), bool)
    is_bucket_match = source == _EXTERNAL_SOURCE
    is_duplicate[concat_ranges(start[is_bucket_match], windows[is_bucket_match])] = True
    start = start[~is_bucket_match]
    windows = windows[~is_bucket_match]
    source = source[~is_bucket_match]
    in_later_doc = np.repeat(
        _doc_ids_at(shard, source) < _doc_ids_at(shard, start), windows
    )
    is_duplicate[concat_ranges(start, windows)] = (
        in_later_doc | is_duplicate[concat_ranges(source, windows)]
    )

    is_removed = window_coverage_mask(is_duplicate, length)
    starts, ends, span_offsets = shard.texts.runs(is_removed)
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    deduplicated = Texts(
        data[~is_removed], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    columns = [
        shard.doc_ids,
        np.diff(offsets),
        to_list_array(spans, span_offsets),
        deduplicated.to_arrow(),
    ]
    return pa.table(columns, ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_strings(
    docs: DataFrame,
    min_length: int = 50,
    hot_anchor: int = 10_000,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes that also occur in a document with a smaller id.

    Returns one row per document with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as UTF-8 byte
    offsets, and the ``kept`` bytes. A span can split a multibyte character; use ``make_valid_utf8`` to convert
    the bytes back to text. Matches are computed on the original input and never cross document boundaries.
    Substrings repeated only within a single document are kept.

    Null text is treated as empty, and duplicate rows produce one row. Documents with the same id are not
    deduplicated against each other, and null ids sort last. Other columns are ignored, and empty input returns
    no rows. Each task loads one shard of complete texts. ``hot_anchor`` and ``shard_bytes`` affect only load
    balancing.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    shards = Shards.of(docs, shard_bytes)
    checkpoint = RollingCheckpoint()
    bucket_fn = partial(
        _bucket_fragments,
        length=min_length,
        buckets=shards.count,
        hot_anchor=hot_anchor,
    )
    fragments = shards.with_frequencies(
        lambda texts: _build_fragments(texts, min_length).anchors,
        bucket_fn,
        _FRAGMENTS_SCHEMA,
    )
    fragments = checkpoint.store(fragments, WIDE_ROW_WRITE_OPTIONS)
    is_local_duplicate = col("bucket") == _LOCAL_DUPLICATES_BUCKET
    buckets = shards.grouped(
        fragments.where(~is_local_duplicate).drop("windows", "source"), "bucket"
    )
    matches = buckets.applyInArrow(
        lambda bundles: _match_fragments(bundles, min_length), _RUNS_SCHEMA
    )
    all_matches = checkpoint.store(
        matches.union(fragments.where(is_local_duplicate).select(*matches.columns)),
        WIDE_ROW_WRITE_OPTIONS,
    )
    return shards.with_messages(
        all_matches, partial(_cut, length=min_length), _RESULT_SCHEMA
    )
