"""Classify paragraphs and aggregate the detected licenses per document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
)

from chattrail.llm.common.documents import select_keyed_docs
from chattrail.llm.licenses.catalog import UNKNOWN_LICENSE
from chattrail.llm.licenses.classifier import LicenseClassifier

# Split only on newlines that end a sentence or precede a blank line, so line-wrapped headers stay intact.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|(?=[ \t\r#*/;-]*+\n))"


def find_license_notices(docs: DataFrame, classifier: LicenseClassifier) -> DataFrame:
    """Return ``doc``, 0-based ``paragraph``, ``family``, ``probability`` and ``similarity`` for each confirmed notice."""
    exploded = posexplode(split("text", _PARAGRAPH_BREAK_PATTERN))
    paragraphs = select_keyed_docs(docs).select(
        "doc", exploded.alias("paragraph", "text")
    )
    return (
        classifier.classify(paragraphs, ["doc", "paragraph"])
        .where(col("family") != UNKNOWN_LICENSE)
        .drop("predicted")
    )


def scan_licenses(docs: DataFrame, classifier: LicenseClassifier) -> DataFrame:
    """Return each row's ``doc_id``, most likely ``license``, its ``probability``, all ``families`` and ``n_notices``.

    Documents without a confirmed notice, including those with null or empty text, get ``UNKNOWN_LICENSE`` and a
    null probability. Ties go to the family name that sorts last. Each document is scanned independently and in
    full, regardless of its id, and duplicate rows are preserved. Other columns are ignored, and empty input
    returns no rows.
    """
    notices_by_doc = find_license_notices(docs, classifier).groupBy("doc")
    summaries = notices_by_doc.agg(
        F.max(struct(F.round("probability", 4).alias("probability"), "family")).alias(
            "best"
        ),
        sort_array(collect_set("family")).alias("families"),
        count("*").alias("n_notices"),
    )
    return (
        select_keyed_docs(docs)
        .join(summaries, "doc", "left")
        .select(
            "doc_id",
            coalesce("best.family", lit(UNKNOWN_LICENSE)).alias("license"),
            "best.probability",
            coalesce("families", array()).alias("families"),
            coalesce("n_notices", lit(0)).alias("n_notices"),
        )
    )
