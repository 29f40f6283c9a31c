"""Evaluate document quality with two fixed rules, then a learned decision list. Evaluation needs no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, when

from chattrail.llm.common.frames import bounded_sample
from chattrail.llm.quality.decision_list import DecisionList, learn_decision_list
from chattrail.llm.quality.statistics import FEATURES, features, compute_text_counts

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def _fails_base_rules(counts: Column) -> Column:
    word_count = counts["n_words"]
    return (word_count < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * word_count
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DecisionList:
    """Learn rules that reject documents with a ``quality`` label of 0, training on those that pass the base rules.

    The rules are fitted on the driver using the statistics of at most ``max_examples`` labeled documents.
    Labels are deduplicated and those with nulls are dropped. No rules are learned unless both classes occur.
    """
    sampled_labels = bounded_sample(
        labels.select("doc_id", "quality").dropna().distinct(), max_examples
    )
    labeled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    counts = col("counts")
    features_df = labeled_docs.select(
        compute_text_counts(col("text")).alias("counts"), "quality"
    ).select(
        _fails_base_rules(counts).alias("base_failed"),
        (col("quality") == 0).alias("is_bad"),
        *(value.alias(name) for name, value in features(counts).items()),
    )
    table = bounded_sample(features_df, max_examples).toArrow()
    table = table.filter(~table["base_failed"].to_numpy())
    return learn_decision_list(
        {name: table[name].to_numpy() for name in FEATURES}, table["is_bad"].to_numpy()
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, the text counts, ``base_failed``, ``kept`` and the rejecting ``rule`` for each row.

    The base rules reject texts with fewer than ``MIN_WORDS`` words (including null and empty texts) or with
    more than ``MAX_REPEATED_PERCENT`` of their words in repeated n-grams. Rows are evaluated independently and
    in full, regardless of id or length, so duplicates are preserved. Other columns are ignored, and empty
    input returns no rows. See ``compute_text_counts`` for the counts.
    """
    counts = col("counts")
    base_failed = _fails_base_rules(counts)
    reason = rules.reason(features(counts))
    return docs.select(
        "doc_id", compute_text_counts(col("text")).alias("counts")
    ).select(
        "doc_id",
        "counts.*",
        base_failed.alias("base_failed"),
        (~base_failed & reason.isNull()).alias("kept"),
        when(~base_failed, reason).alias("rule"),
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Filter to the rows that ``evaluate_quality`` marks as ``kept``, preserving all columns."""
    counts = compute_text_counts(docs["text"])
    return docs.where(
        ~_fails_base_rules(counts) & rules.reason(features(counts)).isNull()
    )
