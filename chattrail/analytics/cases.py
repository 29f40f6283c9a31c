"""Per-conversation summaries and the reports derived from them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    nullif,
    sha2,
    struct,
    unix_date,
    when,
)

from chattrail import vocabulary as words
from chattrail.functions.times import elapsed_micros, elapsed_ms, local_day, to_micros
from chattrail.operators.groups import join_groups, top_per_group
from chattrail.operators.ordered import Ordering, previous
from chattrail.plans.blocks import CASE_ORDER, get_named_block
from chattrail.plans.events import is_failed_call, is_rule
from chattrail.workspace import stored

COMPLETED, FAILED, ABANDONED = OUTCOMES = ("completed", "failed", "abandoned")
OUTCOME_RULES = (words.FLOW_END, *words.ERROR_LABELS)

_USER_ORDER = Ordering(("user_id",), ("started_at", "case_id"))


def outcome() -> Column:
    """Classify a case's outcome from its ``completed`` flag and ``engine_errors`` count."""
    return (
        when(col("completed"), COMPLETED)
        .when(col("engine_errors") > 0, FAILED)
        .otherwise(ABANDONED)
    )


def case_outcomes(events: DataFrame, *aggregates: Column) -> DataFrame:
    """Return ``outcome``, ``completed``, ``engine_errors`` and any additional aggregates for each case."""
    cases = events.groupBy("case_id").agg(
        bool_or(is_rule(words.FLOW_END)).alias("completed"),
        count_if(is_rule(*words.ERROR_LABELS)).alias("engine_errors"),
        *aggregates,
    )
    return cases.withColumn("outcome", outcome())


def last_block(block: Column) -> Column:
    """Return an aggregate expression for the last named block in a case."""
    return coalesce(CASE_ORDER.last_value(block), lit(words.UNKNOWN_BLOCK))


def case_summaries(events: DataFrame) -> DataFrame:
    """Summarise each conversation's user, timing, error counts and outcome.

    Uses a single aggregation, so even the largest case is reduced to one row per task before the shuffle.
    """
    cases = case_outcomes(
        events,
        CASE_ORDER.last_value(col("user_id")).alias("user_id"),
        CASE_ORDER.last_value(nullif("ctx_valor", lit(""))).alias("segment"),
        last_block(get_named_block()).alias("last_block"),
        F.min("ts_utc").alias("started_at"),
        F.max("ts_utc").alias("ended_at"),
        count("*").alias("event_count"),
        count_if(is_rule(*words.CALL_FORMS)).alias("calls"),
        count_if(is_failed_call()).alias("failed_calls"),
        count_if(is_rule(words.FALLBACK)).alias("fallbacks"),
    )
    return cases.select(
        "case_id",
        "user_id",
        "segment",
        "last_block",
        "started_at",
        "ended_at",
        local_day(col("started_at")).alias("start_day"),
        elapsed_ms("started_at", "ended_at").alias("duration_ms"),
        "event_count",
        "calls",
        "failed_calls",
        "fallbacks",
        "engine_errors",
        "outcome",
    )


def daily_outcomes(summaries: DataFrame) -> DataFrame:
    """Count outcomes per start day and segment, with daily and trailing seven-day completion rates."""
    daily_counts = (
        summaries.dropna(subset=["start_day"])
        .groupBy("start_day", "segment")
        .agg(
            count("*").alias("cases"),
            *(count_if(col("outcome") == name).alias(name) for name in OUTCOMES),
        )
    )
    window_7d = (
        Window.partitionBy("segment")
        .orderBy(unix_date(col("start_day").cast("date")))
        .rangeBetween(-6, 0)
    )
    return daily_counts.withColumns(
        {
            "completion_rate": col(COMPLETED) / col("cases"),
            "completion_rate_7d": F.sum(COMPLETED).over(window_7d)
            / F.sum("cases").over(window_7d),
        }
    )


def find_repeat_contacts(
    summaries: DataFrame, max_gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find cases opened at most ``max_gap`` after the user's previous case ended, suggesting an unresolved issue."""
    valid_summaries = summaries.where("user_id != '' AND started_at IS NOT NULL")
    cases = stored(
        valid_summaries.select(
            *_USER_ORDER.columns, "ended_at", "outcome", "last_block"
        )
    )
    case_details = struct("case_id", "ended_at", "outcome", "last_block")
    with_previous = _USER_ORDER.scan(
        _USER_ORDER.sliced(cases), before=previous(case_details)
    )
    return with_previous.where(
        elapsed_micros("before.ended_at", "started_at") <= to_micros(max_gap)
    ).select(
        "case_id",
        "user_id",
        "started_at",
        *(
            col(f"before.{name}").alias(f"previous_{name}")
            for name in ("case_id", "outcome", "last_block")
        ),
        elapsed_ms("before.ended_at", "started_at").alias("gap_ms"),
    )


def sample_cases_for_audit(summaries: DataFrame, sample_size: int = 10) -> DataFrame:
    """Return a deterministic sample of cases, stratified by day and outcome, with sampling weights."""
    stratum_keys = ["start_day", "outcome"]
    cases = stored(summaries.select("case_id", *stratum_keys, "event_count"))
    sampled = top_per_group(
        cases, stratum_keys, [sha2("case_id", 256)], sample_size, "pick_no"
    )
    with_counts = join_groups(
        sampled,
        cases.groupBy(*stratum_keys).agg(count("*").alias("stratum_cases")),
        stratum_keys,
    )
    weight = col("stratum_cases") / least("stratum_cases", lit(sample_size))
    return with_counts.select(
        "case_id",
        *stratum_keys,
        "pick_no",
        "stratum_cases",
        weight.alias("weight"),
        "event_count",
    )
