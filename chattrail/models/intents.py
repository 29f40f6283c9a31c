"""Discover user intents that no menu covers, without a synonym list.

Users who are not understood usually rephrase their request. Texts that follow each other within a case far more
often than expected by chance are therefore treated as the same intent, even if they share no words. Each text is
represented by its *keyword*: its rarest word after typo correction, which rules out common courtesy words.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    countDistinct,
    explode,
    length,
    lit,
    max_by,
    overlay,
    regexp_extract_all,
    sequence,
    stack,
    struct,
    transform,
    when,
)

from chattrail.functions.text import normalise_and_strip_accents
from chattrail.operators.graphs import connected_components
from chattrail.operators.groups import join_groups
from chattrail.operators.ordered import Ordering, previous
from chattrail.workspace import RollingCheckpoint, stored

_TURN_ORDER = Ordering(("case_id",), ("typed_at", "turn_id"))
# A word is treated as a typo if another word that differs by one letter is at least this many times as frequent.
_TYPO_RATIO = 10


def _map_spelling_variants(occurrences: DataFrame) -> DataFrame:
    """Map each ``word`` to its typo-corrected ``keyword`` and the number of ``cases`` containing that keyword."""
    word_counts_df = occurrences.groupBy("word").agg(
        countDistinct("case_id").alias("cases")
    )
    word = col("word")
    deletion_variants = transform(
        sequence(lit(1), length(word) + 1), lambda pos: overlay(word, lit(""), pos, 1)
    )
    variants_df = stored(
        word_counts_df.withColumn("variant", explode(deletion_variants))
    )
    most_frequent_df = variants_df.groupBy("variant").agg(
        F.max(struct("cases", "word")).alias("best")
    )
    best_matches_df = (
        join_groups(variants_df, most_frequent_df, ["variant"])
        .groupBy("word", "cases")
        .agg(F.max("best").alias("best"))
    )
    is_typo = col("best.cases") >= _TYPO_RATIO * col("cases")
    corrected = when(is_typo, col("best")).otherwise(struct("cases", "word"))
    return best_matches_df.select(
        "word", corrected["word"].alias("keyword"), corrected["cases"].alias("cases")
    )


def _with_keywords(turns: DataFrame, min_cases: int) -> DataFrame:
    words = regexp_extract_all(
        normalise_and_strip_accents(col("typed_text")), lit(r"\p{L}{3,30}"), 0
    )
    occurrences_df = stored(
        turns.select("turn_id", "case_id", explode(array_distinct(words)).alias("word"))
    )
    candidates_df = join_groups(
        occurrences_df,
        _map_spelling_variants(occurrences_df).where(col("cases") >= min_cases),
        ["word"],
    )
    keywords_df = candidates_df.groupBy("turn_id").agg(
        F.min(struct("cases", "keyword"))["keyword"].alias("keyword")
    )
    return stored(
        turns.select(*_TURN_ORDER.columns, "block").join(keywords_df, "turn_id", "left")
    )


def _count_rephrasings(turns: DataFrame) -> DataFrame:
    """Count the ``cases`` in which keywords ``src`` and ``dst`` are consecutive, emitting each pair in both directions."""
    valid_df = turns.dropna(subset=["case_id", "typed_at", "keyword"])
    pairs_df = _TURN_ORDER.scan(
        _TURN_ORDER.sliced(valid_df), before=previous(col("keyword"))
    ).dropna(subset="before")
    symmetric_df = pairs_df.select(
        "case_id",
        stack(lit(2), "before", "keyword", "keyword", "before").alias("src", "dst"),
    )
    return stored(
        symmetric_df.groupBy("src", "dst").agg(countDistinct("case_id").alias("cases"))
    )


def _link_keyword_groups(
    rephrasings: DataFrame,
    groups: DataFrame,
    min_cases: int,
    min_confidence: float,
    min_lift: float,
) -> DataFrame:
    """Link each keyword group to its most frequent rephrasing target that meets the support, confidence and lift thresholds."""
    for endpoint in ("src", "dst"):
        joined_df = join_groups(
            rephrasings, groups.toDF(endpoint, "group_name"), [endpoint]
        )
        rephrasings = joined_df.drop(endpoint).withColumnRenamed("group_name", endpoint)
    transitions_df = stored(
        rephrasings.groupBy("src", "dst").agg(F.sum("cases").alias("cases"))
    )
    totals_df = transitions_df.groupBy("src").agg(F.sum("cases"))
    grand_total = transitions_df.agg(F.sum("cases")).first()[0] or 0
    for endpoint in ("src", "dst"):
        transitions_df = join_groups(
            transitions_df, totals_df.toDF(endpoint, f"{endpoint}_total"), [endpoint]
        )
    confidence = col("cases") / col("src_total")
    lift = confidence * grand_total / col("dst_total")
    meets_thresholds = (
        (col("cases") >= min_cases)
        & (confidence >= min_confidence)
        & (lift >= min_lift)
    )
    candidates_df = transitions_df.where(meets_thresholds & (col("src") != col("dst")))
    return candidates_df.groupBy("src").agg(
        max_by("dst", struct("cases", "dst")).alias("dst")
    )


def discover_intents(
    turns: DataFrame,
    min_cases: int = 3,
    min_confidence: float = 0.08,
    min_lift: float = 3.0,
) -> DataFrame:
    """Return each turn with its ``keyword``, ``intent`` and ``intent_turns``, the turn count used to rank intents by demand.

    An intent is named after its most frequent keyword. Keyword groups are merged iteratively while at least ``min_cases``
    cases and a ``min_confidence`` fraction of one group's rephrasings lead to another, with a lift of at least ``min_lift``.
    Turns without a case or timestamp do not count as rephrasings but still get an intent; those without a keyword get null.
    """
    turns = _with_keywords(turns, min_cases)
    checkpoint = RollingCheckpoint()
    rephrasings_df = _count_rephrasings(turns)
    keyword_counts_df = stored(
        turns.dropna(subset="keyword").groupBy("keyword").count()
    )
    groups_df = keyword_counts_df.select("keyword", col("keyword").alias("node"))
    while (
        edges_df := stored(
            _link_keyword_groups(
                rephrasings_df, groups_df, min_cases, min_confidence, min_lift
            )
        )
    ).count():
        components_df = connected_components(
            groups_df.select("node").distinct(), edges_df
        )
        groups_df = checkpoint.store(
            join_groups(groups_df, components_df, ["node"]).selectExpr(
                "keyword", "group_name AS node"
            )
        )
    intents_df = (
        groups_df.join(keyword_counts_df, "keyword")
        .groupBy("node")
        .agg(
            max_by("keyword", struct("count", "keyword")).alias("intent"),
            F.sum("count").alias("intent_turns"),
        )
    )
    labelled_df = join_groups(
        turns, stored(groups_df.join(intents_df, "node")), ["keyword"], "left"
    )
    return labelled_df.select(
        "turn_id", "case_id", "block", "keyword", "intent", "intent_turns"
    )
