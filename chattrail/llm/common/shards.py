"""Count shingles and other keys across the corpus and send the counts to the tasks that hold the texts.

A corpus has hundreds of keys per document, and most of them occur once. One row per key would make the
shuffle several times as large as the text. Instead:

1. documents are hash-partitioned into *shards* of a few megabytes;
2. each shard pre-aggregates its key counts and sends every *bucket* of the key space one *bundle*, a row of arrays;
3. each bucket sums the counts and returns totals to each shard, only for keys that occur more than once.

Even a hot key found in a third of all documents thus reaches its bucket only once per shard. Every step is a
pure function of its shuffled input, so Spark can safely retry any task.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod

from chattrail.llm.common.arrays import to_list_array, run_offsets, combine_chunks
from chattrail.llm.common.documents import select_keyed_docs
from chattrail.llm.common.frames import get_shuffle_partitions
from chattrail.llm.common.texts import Texts

SHARD_BYTES = 8 << 20
ARROW_DOC_KEY_TYPE = pa.struct([("id", pa.int64()), ("tag", pa.int64())])

_COUNTS_SCHEMA = "shard int, bucket int, cell array<int>, count array<int>"
_BUNDLE_BYTES = 64
_MIN_SHARD_BYTES = 1 << 16
_MAX_COUNT = 2**31 - 1


def pack_bundles(
    shard: np.ndarray | int,
    bucket: np.ndarray | int,
    columns: Mapping[str, np.ndarray | pa.Array],
) -> pa.Table:
    """Group values into one row per (``shard``, ``bucket``) pair, with an array for each column."""
    shard, bucket = np.broadcast_arrays(
        np.asarray(shard, np.int32), np.asarray(bucket, np.int32)
    )
    group_key = (shard.astype(np.int64) << 32) + bucket
    order = np.argsort(group_key, kind="stable")
    offsets = run_offsets(group_key[order])
    first_indices = order[offsets[:-1]]
    arrays = {
        name: to_list_array(values.take(order), offsets)
        for name, values in columns.items()
    }
    return pa.table(
        {"shard": shard[first_indices], "bucket": bucket[first_indices], **arrays}
    )


def unpack_bundles(bundles: pa.Table) -> dict[str, pa.Array]:
    """Flatten the output of ``pack_bundles``, repeating ``shard`` and ``bucket`` for every value."""
    row_indices = pc.list_parent_indices(combine_chunks(bundles.columns[-1]))
    columns = {name: combine_chunks(bundles[name]) for name in bundles.column_names}
    return {
        name: c.flatten() if pa.types.is_list(c.type) else c.take(row_indices)
        for name, c in columns.items()
    }


def _cells(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Map 64-bit keys to counter cells, each made of a bucket id and the key's low 32 bits."""
    return ((keys >> 32) * np.uint64(buckets) >> 32 << 32) | (keys & 0xFFFFFFFF)


class KeyFrequencies:
    """Corpus-wide frequencies of a shard's keys.

    A key has the same frequency in every shard. About one key in three thousand collides with another, so
    a frequency can be overestimated but never underestimated; 1 guarantees that a key is unique.
    """

    def __init__(self, global_counts: pa.Table, buckets: int) -> None:
        columns = unpack_bundles(global_counts)
        cells = columns["bucket"].to_numpy().astype(np.uint64) << 32 | columns[
            "cell"
        ].to_numpy().view(np.uint32)
        order = np.argsort(cells, kind="stable")
        self._cells = np.append(cells[order], np.uint64(2**64 - 1))
        self._counts = np.append(columns["count"].to_numpy()[order], 1)
        self._buckets = buckets

    def of(self, keys: np.ndarray) -> np.ndarray:
        cells = _cells(keys, self._buckets)
        indices = np.searchsorted(self._cells, cells)
        return np.where(self._cells[indices] == cells, self._counts[indices], 1)


class Shard(NamedTuple):
    """The documents of one shard, sorted by document key."""

    number: int
    docs: pa.StructArray
    doc_ids: pa.Array
    texts: Texts

    @classmethod
    def of(cls, table: pa.Table) -> "Shard":
        table = table.take(
            pc.sort_indices(
                combine_chunks(table["doc"]),
                [("id", "ascending"), ("tag", "ascending")],
            )
        )
        return cls(
            table["shard"][0].as_py(),
            combine_chunks(table["doc"]).cast(ARROW_DOC_KEY_TYPE),
            table["doc_id"],
            Texts.of(table["text"]),
        )


def _sum_counts(bundles: pa.Table) -> pa.Table:
    columns = {
        name: column.to_numpy() for name, column in unpack_bundles(bundles).items()
    }
    _, cell_indices = np.unique(columns["cell"], return_inverse=True)
    totals = np.minimum(np.bincount(cell_indices, columns["count"]), _MAX_COUNT).astype(
        np.int32
    )[cell_indices]
    is_repeated = totals > 1
    global_counts = {"cell": columns["cell"][is_repeated], "count": totals[is_repeated]}
    return pack_bundles(
        columns["shard"][is_repeated], columns["bucket"][is_repeated], global_counts
    )


@dataclass(frozen=True)
class Shards:
    """The distinct documents of a corpus, partitioned into ``count`` shards. There are as many buckets as shards."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> "Shards":
        """Hash-partition ``docs`` into shards. The input is read several times and should be materialized.

        Beyond a terabyte, shard size grows with the square root of the corpus size, to 80 MB at 100 TB. This
        keeps a bucket that receives a bundle from every shard as small as a shard.
        """
        keyed_docs = select_keyed_docs(docs)
        stats_by_id = keyed_docs.groupBy("doc_id").agg(
            F.count("*").alias("rows"), F.sum(octet_length("text")).alias("bytes")
        )
        max_rows_per_id, total_bytes = (
            value or 0
            for value in stats_by_id.agg(F.max("rows"), F.sum("bytes")).first()
        )
        shards_for_memory = math.ceil(
            total_bytes / max(shard_bytes, math.isqrt(total_bytes * _BUNDLE_BYTES))
        )
        shards_for_parallelism = min(
            get_shuffle_partitions(docs.sparkSession), total_bytes // _MIN_SHARD_BYTES
        )
        num_shards = max(shards_for_memory, shards_for_parallelism, 1)
        distinct_docs = keyed_docs.distinct() if max_rows_per_id > 1 else keyed_docs
        return cls(
            distinct_docs.withColumn(
                "shard", pmod("doc.tag", lit(num_shards)).cast("int")
            ),
            num_shards,
        )

    def grouped(self, df: DataFrame, partition_col: str) -> GroupedData:
        """Group by ``shard`` or ``bucket``, one group per task. Hash partitioning would give some tasks several."""
        return df.repartitionById(self.count, partition_col).groupBy(partition_col)

    def with_messages(
        self,
        messages: DataFrame,
        func: Callable[[Shard, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with ``messages`` on ``shard`` and apply ``func`` to each shard and its messages."""
        cogrouped = self.grouped(self.rows, "shard").cogroup(
            self.grouped(messages, "shard")
        )
        return cogrouped.applyInArrow(
            lambda table, shard_messages: func(Shard.of(table), shard_messages), schema
        )

    def with_frequencies(
        self,
        extract_keys: Callable[[Texts], np.ndarray],
        func: Callable[[Shard, KeyFrequencies], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count the 64-bit hashes returned by ``extract_keys`` across all texts, then apply ``func`` to each shard."""
        num_buckets = self.count

        def count_keys(table: pa.Table) -> pa.Table:
            shard = Shard.of(table)
            cells = np.sort(_cells(extract_keys(shard.texts), num_buckets))
            offsets = run_offsets(cells)
            distinct_cells = cells[offsets[:-1]]
            columns = {
                "cell": distinct_cells.astype(np.int32),
                "count": np.diff(offsets).astype(np.int32),
            }
            return pack_bundles(shard.number, distinct_cells >> 32, columns)

        partial_counts = self.grouped(self.rows, "shard").applyInArrow(
            count_keys, _COUNTS_SCHEMA
        )
        global_counts = self.grouped(partial_counts, "bucket").applyInArrow(
            _sum_counts, _COUNTS_SCHEMA
        )
        return self.with_messages(
            global_counts,
            lambda shard, counts: func(shard, KeyFrequencies(counts, num_buckets)),
            schema,
        )
