"""Approximate distinct user and case counts over any date range, using daily HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
)

# 2 ** 16 buckets: at most 64 KB per sketch, for a standard error of 0.4%.
_HLL_LG_CONFIG_K = 16


def _build_hll_sketch(column_name: str) -> Column:
    # Add a prefix because sketches ignore empty strings, which count as ids here.
    return hll_sketch_agg(concat(lit("#"), column_name), _HLL_LG_CONFIG_K)


def _estimate_distinct_count(sketches: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))


def daily_sketches(events: DataFrame) -> DataFrame:
    """Return one bounded-size row per local day with the exact event count and HLL sketches of user and case ids."""
    return (
        events.where("dia_real IS NOT NULL")
        .groupBy("dia_real")
        .agg(
            count("*").alias("event_count"),
            _build_hll_sketch("user_id").alias("user_sketch"),
            _build_hll_sketch("case_id").alias("case_sketch"),
        )
    )


def estimate_audience_between(
    sketches: DataFrame, first_day: str, last_day: str
) -> DataFrame:
    """Estimate distinct ``users`` and ``cases`` from ``first_day`` to ``last_day``, inclusive."""
    in_range = sketches.where(col("dia_real").between(first_day, last_day))
    return in_range.agg(
        _estimate_distinct_count("user_sketch").alias("users"),
        _estimate_distinct_count("case_sketch").alias("cases"),
    )


def estimate_daily_audience(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and cases per day, and distinct users over a trailing seven-day window."""
    day = col("dia_real").cast("date")
    rolling_sketches = sketches.select(
        explode(sequence(day, date_add(day, 6)).cast("array<string>")).alias(
            "dia_real"
        ),
        "user_sketch",
    )
    return sketches.join(
        rolling_sketches.groupBy("dia_real").agg(
            _estimate_distinct_count("user_sketch").alias("users_7d")
        ),
        "dia_real",
    ).select(
        "dia_real",
        "event_count",
        hll_sketch_estimate("user_sketch").alias("users"),
        hll_sketch_estimate("case_sketch").alias("cases"),
        "users_7d",
    )
