"""Rule maintenance tools: evaluate candidate rules and find records that the current rules miss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    count,
    countDistinct,
    explode,
    forall,
    get,
    isnull,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from chattrail.functions.logic import all_of, with_costly
from chattrail.functions.text import character_ngrams, digest, mask_numbers
from chattrail.operators.groups import join_groups
from chattrail.schemas import LINE_KEY
from chattrail.workspace import stored

WILDCARD = "<*>"
MAX_INLINE_RULES = 100

_ANCHOR_LENGTH = 6


def _rule_sort_key() -> Column:
    return struct(isnull("rule_rank"), "rule_rank", "rule_id")


def label_by_rules(
    records: DataFrame, rules: DataFrame, max_inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Return the number of matching rules for each record, with the ID and label of the top-ranked match.

    ``rules`` has ``rule_id``, ``rule_rank``, ``needles`` (literal substrings) and ``rule_label``. Small rule
    sets are compiled into one expression to avoid a shuffle. Larger ones use a join, with the same result.
    """
    valid_rules = rules.where(
        (array_size("needles") > 0)
        & forall("needles", lambda needle: F.length(needle) > 0)
    )
    top_rules = valid_rules.orderBy(_rule_sort_key()).take(max_inline_rules + 1)
    can_inline = 0 < len(top_rules) <= max_inline_rules
    labelled = (
        _label_inline(records, top_rules)
        if can_inline
        else _label_by_join(records, valid_rules)
    )
    return labelled.select(
        *LINE_KEY,
        "rule_id",
        "rule_label",
        coalesce("rules_matched", lit(0)).cast("bigint").alias("rules_matched")
    )


def _label_inline(records: DataFrame, rules: Sequence[Row]) -> DataFrame:
    text = col("msg_text")
    matches = array(
        *(all_of(text.contains(needle) for needle in rule.needles) for rule in rules)
    )
    match_index = array_position("_matches", True).cast("int") - 1
    return with_costly(records, _matches=when(text.isNotNull(), matches)).withColumns(
        {
            "rule_id": get(lit([rule.rule_id for rule in rules]), match_index).cast(
                "bigint"
            ),
            "rule_label": get(
                lit([rule.rule_label for rule in rules]), match_index
            ).cast("string"),
            "rules_matched": array_size(array_remove("_matches", False)),
        }
    )


def _select_rule_anchors(rules: DataFrame) -> DataFrame:
    """Select an anchor for each rule: the n-gram of its longest needle shared by the fewest other rules."""
    needles_with_length = transform(
        "needles", lambda needle: struct(F.length(needle), needle.alias("needle"))
    )
    longest = array_max(needles_with_length)["needle"]
    is_short = F.length(longest) < _ANCHOR_LENGTH
    ngrams = when(is_short, array(longest)).otherwise(
        character_ngrams(longest, _ANCHOR_LENGTH)
    )
    candidates = rules.select("rule_id", explode(ngrams).alias("anchor"))
    return (
        candidates.join(candidates.groupBy("anchor").count(), "anchor")
        .groupBy("rule_id")
        .agg(min_by("anchor", "count").alias("anchor"))
    )


def _label_by_join(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Label records using an equi-join on anchors, since a text can only match rules whose anchor it contains."""
    anchors = stored(_select_rule_anchors(rules))
    lengths = anchors.agg(collect_set(F.length("anchor"))).first()[0] or [
        _ANCHOR_LENGTH
    ]
    records = stored(
        records.select(*LINE_KEY, "msg_text", digest(col("msg_text")).alias("text_id"))
    )
    texts = stored(
        records.where("msg_text IS NOT NULL").select("text_id", "msg_text").distinct()
    )
    ngrams = array_distinct(
        concat(*(character_ngrams(col("msg_text"), length) for length in lengths))
    )
    candidates = texts.select("text_id", explode(ngrams).alias("anchor")).join(
        anchors, "anchor"
    )
    matches = (
        candidates.join(rules, "rule_id")
        .join(texts, "text_id")
        .where(forall("needles", lambda needle: contains("msg_text", needle)))
        .groupBy("text_id")
        .agg(
            min_by(struct("rule_id", "rule_label"), _rule_sort_key()).alias("first"),
            count("*").alias("rules_matched"),
        )
    )
    return join_groups(
        records,
        matches.select("text_id", "first.*", "rules_matched"),
        ["text_id"],
        "left",
    )


def unclassified(records: DataFrame) -> DataFrame:
    """Return records whose text matches no rule, adding a ``template`` column with numbers masked."""
    return records.where("rule_no IS NULL AND msg_text IS NOT NULL").withColumn(
        "template", mask_numbers(col("msg_text"), WILDCARD)
    )


def unclassified_templates(records: DataFrame) -> DataFrame:
    """Return the record count, case count, time range and an example for each unclassified template."""
    return (
        unclassified(records)
        .groupBy("template")
        .agg(
            count("*").alias("records"),
            countDistinct("case_id").alias("cases"),
            F.min("ts_utc").alias("first_seen"),
            F.max("ts_utc").alias("last_seen"),
            F.min("msg_text").alias("example"),
        )
    )
