"""Aggregates for the dashboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    countDistinct,
    count_if,
    format_string,
    grouping_id,
    lit,
    when,
)

from chattrail import vocabulary as words
from chattrail.functions.times import (
    HALF_HOUR,
    half_hour_label,
    local_day,
    parse_timestamp,
    period_number,
    period_start,
)
from chattrail.operators.ranges import explode_range
from chattrail.plans.blocks import (
    get_target_block,
    forward_fill_blocks,
    build_case_timeline,
)
from chattrail.workspace import stored

_ROLLUP_COLUMNS = ("dia_real", "TABLA", "Concepto")
_ERROR_COLUMNS = {
    "ok": words.NO_ERROR,
    "internal": words.INTERNAL_ERROR,
    "no_response": words.NO_RESPONSE,
    "bad_format": words.BAD_FORMAT,
    "http_4xx": words.HTTP_4XX,
    "http_5xx": words.HTTP_5XX,
    "business": words.BUSINESS_ERROR,
}


def _distinct_count_aggregates() -> list[Column]:
    return [
        countDistinct("CaseId").alias("cases"),
        countDistinct("UserId").alias("users"),
    ]


def half_hour_traffic(facts: DataFrame) -> DataFrame:
    """Count facts, cases, users, calls and errors per local half hour, zero-filling gaps between facts."""
    is_call = col("TABLA") == words.INTEGRATION_CATEGORY
    count_conditions = {
        "facts": lit(True),
        "calls": is_call,
        "failed_calls": is_call & (col("Estado") == words.FAILED),
        "engine_errors": col("TABLA") == words.ERROR_CATEGORY,
    }
    # Parse and format the labels as UTC so that slots are numbered in local wall-clock time.
    slot_number = period_number(
        parse_timestamp(format_string("%s %s:00", "dia_real", "Intervalo")), HALF_HOUR
    )
    slot_counts = stored(
        facts.where("dia_real IS NOT NULL")
        .groupBy("dia_real", "Intervalo", "CaseId", "UserId")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .groupBy("dia_real", "Intervalo")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            *_distinct_count_aggregates(),
        )
        .withColumn("slot", slot_number)
    )
    slots = explode_range(
        slot_counts.agg(F.min("slot").alias("first"), F.max("slot").alias("last")),
        "first",
        "last",
        "slot",
    )
    slot_start = period_start(col("slot"), HALF_HOUR)
    return (
        slots.join(slot_counts, "slot", "left")
        .fillna(0)
        .select(
            local_day(slot_start, "UTC").alias("dia_real"),
            half_hour_label(slot_start, "UTC").alias("Intervalo"),
            "facts",
            "cases",
            "users",
            "calls",
            "failed_calls",
            "engine_errors",
        )
    )


def fact_rollup(facts: DataFrame) -> DataFrame:
    """Count facts, cases and users in total (``depth`` 0) and per day, category and concept (1 to 3)."""
    pre_aggregated = facts.groupBy(*_ROLLUP_COLUMNS, "CaseId", "UserId").agg(
        count("*").alias("facts")
    )
    # Add a zero-count row so that empty input still produces a grand total.
    zero_row = facts.sparkSession.range(1, numPartitions=1).select(
        col("id").alias("facts")
    )
    depth = len(_ROLLUP_COLUMNS) - bit_count(grouping_id())
    return (
        pre_aggregated.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*_ROLLUP_COLUMNS)
        .agg(
            depth.alias("depth"),
            F.sum("facts").alias("facts"),
            *_distinct_count_aggregates(),
        )
        .where("depth = 0 OR facts > 0")
        .select("depth", *_ROLLUP_COLUMNS, "facts", "cases", "users")
    )


def block_integration_failures(events: DataFrame) -> DataFrame:
    """Count calls and cases with failures per block and integration, with one column per error type."""
    error_type = col("int_tipo_error")
    timeline = build_case_timeline(events, "nav_bloque", "int_nombre", error_type)
    calls = forward_fill_blocks(timeline, Bloque=get_target_block()).where(
        error_type.isNotNull()
    )
    return calls.groupBy("Bloque", col("int_nombre").alias("Concepto")).agg(
        count("*").alias("calls"),
        *(
            count_if(error_type == label).alias(name)
            for name, label in _ERROR_COLUMNS.items()
        ),
        countDistinct(when(error_type != words.NO_ERROR, col("case_id"))).alias(
            "cases_hit"
        ),
    )
