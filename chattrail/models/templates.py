"""Mine message templates from unclassified text to propose new classification rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    count,
    countDistinct,
    flatten,
    lit,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from chattrail.analytics.rules import WILDCARD, unclassified
from chattrail.functions.classify import event_type
from chattrail.functions.logic import all_of, first_match
from chattrail.functions.text import digest, normalise_and_strip_accents
from chattrail.operators.groups import join_groups
from chattrail.vocabulary import RULES
from chattrail.workspace import stored

_SLOT_PATTERN = rf"\Q{WILDCARD}\E"


def _match_normalized_rule(normalized_text: Column) -> Column:
    """Return the number of the first rule that matches the normalized text, ignoring case and accents."""
    return first_match(
        (
            all_of(
                normalized_text.contains(normalise_and_strip_accents(lit(substring)))
                for substring in rule.needles
            ),
            rule.number,
        )
        for rule in RULES
    )


def mine_templates(records: DataFrame, min_variants: int = 3) -> DataFrame:
    """Return one row per template with its wildcard count (``slots``), frequency and proposed match substrings (``needles``).

    Numbers are masked first, and the resulting variants are grouped into families by their first two words. In a
    family with at least ``min_variants`` variants, words found in at most half of them also become wildcards.
    Adjacent wildcards are collapsed, so one can match several words. ``resembles_rule`` and
    ``proposed_event_type`` flag messages that would match an existing rule if case and accents were ignored.
    """
    variants_df = stored(
        unclassified(records)
        .groupBy("template")
        .agg(count("*").alias("records"), F.min("msg_text").alias("example"))
        .withColumns(
            {
                "variant": digest(col("template")),
                "family": digest(substring_index("template", " ", 2)),
            }
        )
    )
    tokens_df = variants_df.select(
        "variant", "family", posexplode(split("template", " ")).alias("pos", "word")
    )
    family_sizes_df = variants_df.groupBy("family").agg(count("*").alias("size"))
    support_df = tokens_df.groupBy("family", "word").agg(
        countDistinct("variant").alias("support")
    )
    is_variable = (col("size") >= min_variants) & (2 * col("support") <= col("size"))
    sorted_tokens = sort_array(
        collect_list(
            struct(
                "pos", when(is_variable, WILDCARD).otherwise(col("word")).alias("word")
            )
        )
    )
    generalized_template = regexp_replace(
        array_join(sorted_tokens["word"], " "),
        f"{_SLOT_PATTERN}(?: {_SLOT_PATTERN})++",
        WILDCARD,
    )
    templates_df = (
        join_groups(
            tokens_df,
            join_groups(support_df, family_sizes_df, ["family"]),
            ["family", "word"],
        )
        .groupBy("variant")
        .agg(generalized_template.alias("template"))
        .join(variants_df.drop("template"), "variant")
        .groupBy("template")
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("variants"),
            F.min("example").alias("example"),
        )
    )
    literal_segments = split("template", _SLOT_PATTERN)
    proposals_df = templates_df.withColumn(
        "folded", normalise_and_strip_accents(col("example"))
    ).select(
        "template",
        (size(literal_segments) - 1).alias("slots"),
        "records",
        "variants",
        "example",
        _extract_match_substrings(literal_segments, col("example")).alias("needles"),
        _match_normalized_rule(col("folded")).alias("resembles_rule"),
    )
    return proposals_df.withColumn(
        "proposed_event_type", event_type(col("resembles_rule"), RULES)
    )


def _extract_match_substrings(literal_segments: Column, example: Column) -> Column:
    """Return a template's literal segments, split into words where their whitespace differs from the logged example."""
    phrases = transform(literal_segments, lambda segment: trim(segment))
    substrings = transform(
        phrases,
        lambda phrase: when(example.contains(phrase), array(phrase)).otherwise(
            split(phrase, " ")
        ),
    )
    return array_remove(flatten(substrings), "")
