"""Parse and checksum rendered conversations to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chattrail.llm.chat.template import parse_turns, unescape

_DIGEST_COLUMNS = {
    "conv_id": "bigint",
    "n_turns": "bigint",
    "turns_sha256": "string",
    "loss_chars": "bigint",
    "loss_sha256": "string",
    "formatted_chars": "bigint",
}
_ROWS_PER_BATCH = 4096


def _digest_conversation(segments: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for segment in segments:
        formatted_chars += len(segment["text"])
        for role, text in parse_turns(segment["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in segment["loss_spans"]:
            text = unescape(segment["text"][span["start"] : span["end"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (row for batch in batches for row in batch.to_pylist())
    digests = (
        (conv_id, *_digest_conversation(group))
        for conv_id, group in groupby(segments, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _ROWS_PER_BATCH)):
        conv_ids, *value_columns = zip(*rows)
        yield pa.record_batch(
            [pa.array(conv_ids, pa.int64()), *map(pa.array, value_columns)],
            list(_DIGEST_COLUMNS),
        )


def compute_conversation_digests(rendered: DataFrame) -> DataFrame:
    """Return counts and hashes of each conversation's turns and loss-span text, plus its rendered length.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline. SHA-256 is sequential,
    so a conversation's segments stream through a single task without all being held in memory.
    """
    segments = rendered.select(
        col("conv_id").cast("bigint"), "segment", "text", "loss_spans"
    )
    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_segments.mapInArrow(
        _digest_batches,
        ", ".join(f"{name} {dtype}" for name, dtype in _DIGEST_COLUMNS.items()),
    )
