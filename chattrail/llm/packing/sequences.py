"""Assign each piece to a slot in a sequence and assemble the sequences.

The packing plan needs only the length histogram, which has at most ``capacity`` rows. Executors compute a
row number for each piece within its length, and that number determines the piece's slot in the plan.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from chattrail.llm.common.frames import (
    WIDE_ROW_WRITE_OPTIONS,
    get_shuffle_partitions,
    create_literal_df,
)
from chattrail.llm.packing.plan import SequenceRun, plan_packing
from chattrail.llm.packing.tokens import tokenize_documents
from chattrail.operators.ordered import SLICE_COLUMN, Ordering, running_count
from chattrail.workspace import stored

CAPACITY = 2048

_PER_LENGTH_ORDER = Ordering(("length",), ("draw",))
_SLOTS_SCHEMA = "length bigint, first bigint, pieces bigint, sequence bigint, repeats bigint, offset bigint"


def _iter_slots(runs: list[SequenceRun]) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOTS_SCHEMA`` rows, each mapping a range of same-length pieces to ``repeats`` adjacent slots per sequence."""
    assigned_counts, sequence_id = Counter(), 0
    for run in runs:
        offset = 0
        for length, repeats in run.contents:
            yield length, assigned_counts[
                length
            ] + 1, repeats * run.sequences, sequence_id, repeats, offset
            assigned_counts[length] += repeats * run.sequences
            offset += length * repeats
        sequence_id += run.sequences


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Bin-pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row gets its own slot, including
    duplicates. Pieces of the same length are ordered by row hash, so the result does not depend on partitioning.
    A length that is null or outside 1 to ``capacity`` raises an error. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    unassigned = pieces.drop("sequence_id", "offset")
    row = struct(unassigned["*"])
    hashed_rows = stored(
        unassigned.select("length", xxhash64(row).alias("draw"), row.alias("row")),
        WIDE_ROW_WRITE_OPTIONS,
    )
    histogram = hashed_rows.groupBy(
        least(greatest("length", lit(0)), lit(capacity + 1))
    ).count()
    # There are only a few runs per length, so the slots table is bounded by the capacity and safe to broadcast.
    slots = create_literal_df(
        spark,
        _iter_slots(plan_packing(dict(histogram.collect()), capacity)),
        _SLOTS_SCHEMA,
    )
    slice_bits = get_shuffle_partitions(spark).bit_length()
    sliced = hashed_rows.withColumn(SLICE_COLUMN, shiftright("draw", 64 - slice_bits))
    numbered = _PER_LENGTH_ORDER.scan(sliced, number=running_count())
    return (
        numbered.join(broadcast(slots), "length")
        .where("number >= first AND number < first + pieces")
        .selectExpr(
            "row.*",
            "sequence + (number - first) div repeats AS sequence_id",
            "offset + (number - first) % repeats * length AS offset",
        )
    )


def pack_documents(
    docs: DataFrame, capacity: int = CAPACITY, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize documents with ``tokenize_documents`` and assign each piece a ``sequence_id`` and ``offset``."""
    return assign_sequences(
        tokenize_documents(docs, capacity, tokenizer_file), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
