"""Assign a unique surrogate to every PII entity in a corpus and substitute it at every mention.

Intermediate results contain the detected PII. They are stored under ``spark.checkpoint.dir`` until the run
ends, so that directory needs the same protection as the input.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, udf

from chattrail.llm.common.documents import (
    DOC_KEY_TYPE,
    apply_edits,
    collect_edits_by_document,
    select_keyed_docs,
)
from chattrail.llm.common.shards import ARROW_DOC_KEY_TYPE
from chattrail.llm.pii.detect import GIVEN_NAME, canonicalize_mention, find_mentions
from chattrail.llm.pii.surrogates import draw, dress
from chattrail.operators.groups import join_groups
from chattrail.workspace import stored, materialize_and_count

_MENTION_SCHEMA = f"doc {DOC_KEY_TYPE}, start bigint, end bigint, kind string, written string, entity string"
_MAX_ATTEMPTS = 64


def _find_pii_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = []
        for row_index, data in enumerate(batch["text"].cast(pa.large_binary())):
            text = (data.as_py() or b"").decode(errors="surrogateescape")
            byte_end = 0
            char_end = 0
            for mention in find_mentions(text):
                mention_text = text[mention.start : mention.end]
                byte_start = byte_end + len(
                    text[char_end : mention.start].encode(errors="surrogateescape")
                )
                byte_end = byte_start + len(mention_text.encode())
                char_end = mention.end
                records.append(
                    (
                        row_index,
                        byte_start,
                        byte_end,
                        mention.kind,
                        mention_text,
                        canonicalize_mention(mention.kind, mention_text),
                    )
                )
        if records:
            row_indices, *columns = map(pa.array, zip(*records))
            doc_keys = batch["doc"].cast(ARROW_DOC_KEY_TYPE).take(row_indices)
            yield pa.record_batch(
                [doc_keys, *columns],
                ["doc", "start", "end", "kind", "written", "entity"],
            )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return one row per PII mention.

    The columns are ``doc``, ``start`` and ``end`` (UTF-8 byte offsets), ``kind``, ``written`` (the original
    text) and ``entity`` (its canonical form).
    """
    return select_keyed_docs(docs).mapInArrow(_find_pii_in_batches, _MENTION_SCHEMA)


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (``kind``, ``entity``) a unique ``surrogate`` that matches no real entity.

    Each attempt generates candidates for all pending entities. A candidate collides if it is a real value,
    is already assigned, or was also generated for an entity that sorts earlier. Entities with collisions are
    retried. Given names are only permuted among themselves, since a large corpus contains all of them.
    """
    surrogate_udf = udf(partial(draw, key), "string", useArrow=True)
    entities = pending = stored(mentions.select("kind", "entity").distinct())
    reserved = entities.where(col("kind") != GIVEN_NAME).toDF("kind", "surrogate")
    assigned = []
    collision_window = Window.partitionBy("kind", "surrogate").orderBy("entity")
    for attempt in range(_MAX_ATTEMPTS):
        candidates = pending.withColumn(
            "surrogate", surrogate_udf("kind", "entity", lit(attempt))
        )
        joined = candidates.join(
            reserved.withColumn("is_taken", lit(True)), ["kind", "surrogate"], "left"
        )
        collides = col("is_taken").isNotNull() | (
            row_number().over(collision_window) > 1
        )
        candidates, num_collisions = materialize_and_count(
            joined.withColumn("collides", collides), col("collides")
        )
        assigned.append(
            candidates.where("NOT collides").select("kind", "entity", "surrogate")
        )
        if not num_collisions:
            return reduce(DataFrame.union, assigned)
        reserved = reserved.union(assigned[-1].drop("entity"))
        pending = candidates.where("collides").select("kind", "entity")
    raise RuntimeError(
        f"{num_collisions} entities found no free surrogate in {_MAX_ATTEMPTS} attempts"
    )


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII with surrogates, returning ``doc_id``, ``text`` and the mention count ``n_replaced`` per row.

    Covers names, email addresses, IP addresses, and phone, card, account and national id numbers. All mentions
    of an entity across the corpus get the same surrogate, formatted to match each mention, and distinct
    entities get distinct surrogates. Runs with the same ``key`` are consistent except where collisions differ.

    Null text stays null, and long texts are not truncated. Duplicate rows are preserved, and ids may be null
    or non-unique. Other columns are ignored, and empty input returns no rows.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    mentions = stored(find_personal_data(docs))
    replacement = udf(dress, "string", useArrow=True)("kind", "written", "surrogate")
    with_surrogates = join_groups(
        mentions, assign_surrogates(mentions, key), ["kind", "entity"]
    )
    # Edits grow with the corpus, so use a sort-merge join, never a broadcast. Texts are shuffled once at any scale.
    edits = stored(
        collect_edits_by_document(
            with_surrogates.withColumn("replacement", replacement)
        )
    ).hint("merge")
    return (
        select_keyed_docs(docs)
        .join(edits, "doc", "left")
        .withColumn("text", apply_edits(col("text"), col("edits")))
        .selectExpr(
            "doc_id", "text", "bigint(coalesce(array_size(edits), 0)) AS n_replaced"
        )
    )
