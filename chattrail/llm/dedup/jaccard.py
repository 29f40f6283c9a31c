"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Count shingles across the corpus and order them by ascending frequency. A document whose prefix in that
   order contains only unique shingles cannot match any other; this filters out most documents.
2. Collapse documents with the same set size and the same shared shingles into one weighted set, keyed by
   ``twins``. This merges any number of exact duplicates, and of copies that differ only in unique words.
3. Assign each prefix shingle's entire posting list to the *group* of the list's minimum member (``leader``), so
   a set is shuffled a few times rather than once per shingle. Split large groups into *tiles* of bounded size.
4. Join the sets within each tile using ``set_index``, emitting a count and one edge per set instead of pairs.
   A pair is counted only in the group that holds the posting list of its first common shingle.

Shingles are compared by 64-bit hashes.
"""

import math
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from chattrail.llm.common.arrays import (
    to_list_array,
    count_per_list,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
    combine_chunks,
)
from chattrail.llm.common.documents import DOC_KEY_TYPE, doc_key, doc_id_from_key
from chattrail.llm.common.frames import WIDE_ROW_WRITE_OPTIONS, get_shuffle_partitions
from chattrail.llm.common.shards import (
    ARROW_DOC_KEY_TYPE,
    SHARD_BYTES,
    KeyFrequencies,
    Shard,
    Shards,
)
from chattrail.llm.common.texts import Texts
from chattrail.llm.dedup.set_index import (
    min_required_overlap,
    prefix_lengths,
    find_similar_sets,
)
from chattrail.operators.graphs import connected_components
from chattrail.operators.groups import join_groups
from chattrail.workspace import stored

_PROFILES_SCHEMA = f"doc {DOC_KEY_TYPE}, doc_id bigint, size bigint, prefix bigint, twins_link boolean, tokens array<bigint>"
_LINKS_SCHEMA = f"member {DOC_KEY_TYPE}, links bigint, root {DOC_KEY_TYPE}"
_SETS_PER_BLOCK = 1024
_TOKENS_PER_BLOCK = 1_000_000
_MIN_BLOCK_SIZE = 32
_TILES_PER_TASK = 4


def _build_shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, along with per-text offsets."""
    sets, sizes = [], []
    for chunk in texts.parts():
        hashes, offsets = chunk.lower_case().words().shingles(words)
        for start, stop in pairwise(offsets):
            hashes[start:stop].sort()
        distinct_mask = run_start_mask(hashes) | run_start_mask(parent_indices(offsets))
        sets.append(hashes[distinct_mask])
        sizes.append(count_per_list(distinct_mask, offsets))
    return np.concatenate(sets), lengths_to_offsets(np.concatenate(sizes))


def _build_profiles(
    shard: Shard, frequencies: KeyFrequencies, words: int, threshold: Fraction
) -> pa.Table:
    """Return each document's set size and, if it passes the prefix filter, its shared shingles, rarest first."""
    tokens, offsets = _build_shingle_sets(shard.texts, words)
    frequency = frequencies.of(tokens)
    sizes = np.diff(offsets)
    shared_counts = count_per_list(frequency > 1, offsets)
    prefix_sizes = np.clip(
        prefix_lengths(sizes, shared_counts, threshold), 0, shared_counts
    )
    indices = np.flatnonzero((frequency > 1) & np.repeat(prefix_sizes > 0, sizes))
    indices = indices[
        np.argsort(
            parent_indices(offsets)[indices] << 32 | frequency[indices], kind="stable"
        )
    ]
    return pa.table(
        {
            "doc": shard.docs,
            "doc_id": shard.doc_ids,
            "size": sizes,
            "prefix": prefix_sizes,
            "twins_link": shared_counts >= min_required_overlap(2 * sizes, threshold),
            "tokens": to_list_array(
                tokens[indices].view(np.int64),
                lengths_to_offsets(shared_counts * (prefix_sizes > 0)),
            ),
        }
    )


def _compute_block_counts(members: DataFrame, sets_per_block: int) -> DataFrame:
    """Compute the number of ``blocks`` to split each group into. Each pair of blocks forms a tile.

    A block must fit in memory. Subject to that limit, a group gets tiles in proportion to its share of all pairs.
    """
    group_sizes = members.groupBy("leader").agg(
        count("*").alias("sets"), F.sum("size").alias("tokens")
    )
    num_sets = col("sets")
    target_tiles = _TILES_PER_TASK * get_shuffle_partitions(members.sparkSession)
    total_pairs = group_sizes.agg(F.sum(num_sets**2 / 2)).first()[0] or 0
    block_size = min(
        sets_per_block, max(math.sqrt(total_pairs / target_tiles), _MIN_BLOCK_SIZE)
    )
    return group_sizes.select(
        "leader",
        ceil(greatest(num_sets / block_size, col("tokens") / _TOKENS_PER_BLOCK)).alias(
            "blocks"
        ),
    )


def _assign_tiles(sets: DataFrame, sets_per_block: int) -> DataFrame:
    """Replicate each set to the tiles ``(leader, low, high)`` that need it.

    ``listed`` holds the positions of the set's tokens whose posting lists belong to that tile's group.
    """
    prefix_tokens = posexplode(F.slice("tokens", 1, col("prefix")))
    postings = sets.select("member", "size", prefix_tokens.alias("place", "token"))
    token_stats = postings.groupBy("token").agg(
        F.min("member").alias("leader"), count("*").alias("holders")
    )
    members = stored(
        join_groups(postings, token_stats.where("holders > 1"), ["token"])
        .groupBy("leader", "member", "size")
        .agg(collect_list("place").alias("listed"))
    )
    with_block_counts = join_groups(
        members, _compute_block_counts(members, sets_per_block), ["leader"]
    )
    return (
        with_block_counts.join(sets.select("member", "weight", "tokens"), "member")
        .withColumn("block", pmod("member.tag", "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("blocks", "other")
    )


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """For each linked set, return the total weight of the matches counted in this tile and its component root."""
    tile = tile.sort_by([("block", "ascending"), ("member", "ascending")])
    block_ids, sizes, weights = (
        tile[name].to_numpy() for name in ("block", "size", "weight")
    )
    indexed_ids, probe_ids = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    tokens = combine_chunks(tile["tokens"])
    assigned_positions = tile["listed"].to_numpy()
    token_ids = np.unique(tokens.flatten().to_numpy(), return_inverse=True)[1]
    sets = [
        token_ids[start:stop]
        for start, stop in pairwise(
            lengths_to_offsets(tokens.value_lengths().to_numpy())
        )
    ]
    link_counts = np.zeros(len(sets), np.int64)
    roots = np.arange(len(sets))
    for probe_id, match_ids, match_positions in (
        find_similar_sets(sets, sizes, probe_ids, indexed_ids, threshold)
        if len(indexed_ids)
        else ()
    ):
        counted_ids = match_ids[
            np.isin(match_positions, assigned_positions[probe_id], kind="table")
        ]
        link_counts[probe_id] += weights[counted_ids].sum()
        link_counts[counted_ids] += weights[probe_id]
        merge_mask = np.zeros(len(sets), bool)
        merge_mask[roots[match_ids]] = merge_mask[roots[probe_id]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    members = combine_chunks(tile["member"]).cast(ARROW_DOC_KEY_TYPE)
    result = pa.table(
        {"member": members, "links": link_counts, "root": members.take(roots)}
    )
    return result.filter((link_counts > 0) | (roots != np.arange(len(sets))))


def _find_duplicate_components(
    docs: DataFrame, words: int, threshold: float, sets_per_block: int, shard_bytes: int
) -> DataFrame:
    """Return each document's set ``size``, ``n_links`` and the ``first`` document of its connected component."""
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    if not (0 < exact_threshold <= 1 and words > 0):
        raise ValueError(
            "the threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    profiles = Shards.of(docs, shard_bytes).with_frequencies(
        lambda texts: _build_shingle_sets(texts, words)[0],
        partial(_build_profiles, words=words, threshold=exact_threshold),
        _PROFILES_SCHEMA,
    )
    is_candidate = col("prefix") > 0
    digest = struct(xxhash64("size", "tokens"), xxhash64("tokens", "size")).cast(
        DOC_KEY_TYPE
    )
    profiles = stored(
        profiles.withColumn("twins", when(is_candidate, digest).otherwise(col("doc"))),
        WIDE_ROW_WRITE_OPTIONS,
    )
    grouped_profiles = profiles.where(is_candidate).groupBy(
        "twins", "size", "prefix", "twins_link"
    )
    sets = grouped_profiles.agg(
        F.min("doc").alias("member"),
        count("*").alias("weight"),
        first("tokens").alias("tokens"),
    )
    sets = stored(sets, WIDE_ROW_WRITE_OPTIONS)

    tiles = _assign_tiles(sets, sets_per_block).groupBy("leader", "low", "high")
    tile_links = stored(
        tiles.applyInArrow(
            lambda tile: _join_tile(tile, exact_threshold), _LINKS_SCHEMA
        )
    )
    intra_set_links = sets.where("twins_link AND weight > 1").selectExpr(
        "member", "weight - 1 AS links"
    )
    link_counts = (
        tile_links.drop("root")
        .union(intra_set_links)
        .groupBy("member")
        .agg(F.sum("links").alias("n_links"))
    )
    nodes = link_counts.join(
        sets.select("member", "twins"), "member"
    ).withColumnRenamed("member", "node")
    components = connected_components(
        nodes.select("node"), tile_links.selectExpr("member AS src", "root AS dst")
    )
    return profiles.join(nodes.join(components, "node"), "twins", "left").selectExpr(
        "doc",
        "doc_id",
        "size",
        "coalesce(group_name, doc) AS first",
        "coalesce(n_links, 0) AS n_links",
    )


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    sets_per_block: int = _SETS_PER_BLOCK,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its
    connected component) and ``n_links`` (the number of similar documents). Words are split on ASCII whitespace,
    and only ASCII letters are lowercased. A text with fewer than ``words`` words forms a single shingle.

    A text that is null or has no words has no shingles or links. Duplicate rows produce one row, while different
    texts with the same id produce one row each. Null ids sort last. Other columns are ignored, empty input
    returns no rows, and texts are never truncated. ``sets_per_block`` and ``shard_bytes`` only affect load balancing.
    """
    return _find_duplicate_components(
        docs, words, threshold, sets_per_block, shard_bytes
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        doc_id_from_key(col("first")).alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each ``jaccard_join`` component, preserving all columns.

    Ties are broken by text hash and then by the other columns, so duplicate rows collapse to one. Texts that
    are null or have no words never match and are retained.
    """
    duplicates = stored(
        _find_duplicate_components(docs, words, threshold, _SETS_PER_BLOCK, SHARD_BYTES)
        .where("doc != first")
        .select("doc")
    )
    keyed_rows = docs.select(doc_key(docs).alias("doc"), struct("*").alias("row"))
    dedup_window = Window.partitionBy("doc").orderBy(
        col("row").dropFields("text").cast("string")
    )
    deduplicated = keyed_rows.withColumn("copy", row_number().over(dedup_window)).where(
        "copy = 1"
    )
    return deduplicated.join(duplicates, "doc", "left_anti").select("row.*")
