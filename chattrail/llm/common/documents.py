"""How documents are told apart, and how findings get back to them. Only built-in functions are used.

Operators read ``doc_id`` and ``text`` and ignore every other column, whatever its name. A *document* is a
pair of id and text: rows equal in both are the same document, and rows that share only their id are
different ones. Where order matters, a null id comes after all others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    get,
    lit,
    nullif,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from chattrail.functions.logic import let

DOC_KEY_TYPE = "struct<id: bigint, tag: bigint>"

_NULL_ID_SENTINEL = 2**63 - 1


def doc_key(docs: DataFrame) -> Column:
    """A value of type ``DOC`` that identifies a row's document, sorts by id and is never null."""
    doc_id = docs["doc_id"].cast("bigint")
    return struct(
        coalesce(doc_id, lit(_NULL_ID_SENTINEL)).alias("id"),
        xxhash64(doc_id, docs["text"]).alias("tag"),
    )


def doc_id_from_key(key: Column) -> Column:
    return nullif(key["id"], lit(_NULL_ID_SENTINEL))


def select_keyed_docs(docs: DataFrame) -> DataFrame:
    """Just ``doc``, ``doc_id`` and ``text``."""
    return docs.select(
        doc_key(docs).alias("doc"),
        col("doc_id").cast("bigint"),
        col("text").cast("string"),
    )


def exclude_docs(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The rows, with all their columns, whose document is not named in the column ``doc`` of ``unwanted``."""
    return docs.join(unwanted, doc_key(docs) == unwanted["doc"], "left_anti")


def collect_edits_by_document(edits: DataFrame) -> DataFrame:
    """Gather rows of ``doc``, ``start``, ``end`` and ``replacement`` into one sorted array ``edits`` per document."""
    return edits.groupBy("doc").agg(
        sort_array(collect_set(struct("start", "end", "replacement"))).alias("edits")
    )


def apply_edits(text: Column, edits: Column) -> Column:
    """The text with the UTF-8 bytes from each ``start`` up to its ``end`` replaced; unchanged if ``edits`` is null.

    Edits may overlap as long as none lies strictly inside another.
    """

    def rewrite(data: Column) -> Column:
        def up_to_edit(edit: Column, index: Column) -> Column:
            resumed = coalesce(get(edits, index - 1)["end"], lit(0))
            return concat(
                substring(data, resumed + 1, edit["start"] - resumed).cast("string"),
                edit["replacement"],
            )

        rest = substr(data, element_at(edits, -1)["end"] + 1).cast("string")
        return concat(array_join(transform(edits, up_to_edit), ""), rest)

    return when(edits.isNull(), text).otherwise(let(text.cast("binary"), rewrite))
