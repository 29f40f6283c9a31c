"""Reliability and latency metrics for each integration."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    desc,
    isnotnull,
    lag,
    lit,
    percentile_approx,
    struct,
    try_multiply,
    when,
)

from chattrail.functions.text import digest
from chattrail.functions.times import elapsed_micros, to_micros
from chattrail.operators.groups import first_per_group, top_per_group, with_percentiles
from chattrail.operators.ordered import latest, previous
from chattrail.plans.blocks import CASE_ORDER, build_case_timeline
from chattrail.plans.events import is_failed_call, is_timed, is_type
from chattrail.schemas import LINE_KEY
from chattrail.vocabulary import ENGINE_ERROR, INTEGRATION
from chattrail.workspace import stored

_DURATION_COLUMN = "int_duracion_ms"


def daily_health(events: DataFrame) -> DataFrame:
    """Compute call volume, error rate and exact latency percentiles per day and integration."""
    keys = ("dia_real", "int_nombre")
    calls = stored(
        events.where(is_type(INTEGRATION)).select(
            *keys, _DURATION_COLUMN, is_failed_call().alias("failed")
        )
    )
    totals = calls.groupBy(*keys).agg(
        count("*").alias("calls"),
        count_if("failed").alias("failed_calls"),
        (count_if("failed") / count("*")).alias("error_rate"),
        count(_DURATION_COLUMN).alias("measured_calls"),
        avg(_DURATION_COLUMN).alias("mean_ms"),
    )
    return with_percentiles(
        totals,
        calls,
        keys,
        _DURATION_COLUMN,
        {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100},
    )


def latency_by_time_of_day(events: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate latency percentiles per integration and half hour of the day in one pass, using mergeable sketches."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        _DURATION_COLUMN,
        [percentile / 100 for percentile in percentiles],
        int(1 / rank_error),
    )
    return (
        events.dropna(subset=[_DURATION_COLUMN, "intervalo_30min"])
        .groupBy("int_nombre", "intervalo_30min")
        .agg(
            count("*").alias("calls"),
            *(
                estimates[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def top_error_reasons(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each integration's most common error reasons, with their share of its total failures."""
    reasons = stored(
        events.where(is_failed_call())
        .groupBy("int_nombre", "int_tipo_error", "int_motivo_error")
        .agg(count("*").alias("failures"), countDistinct("case_id").alias("cases"))
    )
    ranked = top_per_group(
        reasons, ["int_nombre"], [desc("failures"), "int_motivo_error"], top_n
    )
    totals = reasons.groupBy("int_nombre").agg(F.sum("failures").alias("total"))
    return ranked.join(totals, "int_nombre").selectExpr(
        "int_nombre",
        "place",
        "int_tipo_error",
        "int_motivo_error",
        "failures",
        "cases",
        "failures / total AS share",
    )


def find_slow_calls(
    events: DataFrame, mad_threshold: int = 6, min_calls: int = 10
) -> DataFrame:
    """Find calls slower than their integration's median by more than ``mad_threshold`` median absolute deviations."""
    keys = ["int_nombre"]
    duration = col(_DURATION_COLUMN)
    calls = stored(
        events.where(duration.isNotNull()).select(
            *LINE_KEY, "case_id", "int_nombre", _DURATION_COLUMN
        )
    )
    eligible_integrations = (
        calls.groupBy(*keys).count().where(col("count") >= min_calls).drop("count")
    )
    medians = stored(
        with_percentiles(
            eligible_integrations, calls, keys, _DURATION_COLUMN, {"median_ms": 50}
        )
    )
    excess_ms = duration - col("median_ms")
    deviations = calls.join(medians, keys).withColumn("deviation", F.abs(excess_ms))
    baselines = stored(
        with_percentiles(medians, deviations, keys, "deviation", {"mad_ms": 50})
    )
    slow_calls = calls.join(baselines, keys).where(
        excess_ms > try_multiply("mad_ms", lit(mad_threshold))
    )
    return slow_calls.select(*calls.columns, "median_ms", "mad_ms")


def find_retry_chains(
    events: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find sequences of identical calls in a case, where each retry follows a failure within ``max_gap``.

    Duplicate log lines are removed first so that they do not count as retries.
    """
    calls = events.where(is_type(INTEGRATION) & is_timed()).select(
        *CASE_ORDER.columns,
        "int_nombre",
        is_failed_call().alias("failed"),
        digest(col("int_request_raw")).alias("request"),
        digest(col("msg_text")).alias("text"),
    )
    timeline = build_case_timeline(
        first_per_group(calls, ["case_id", "ts_utc", "text"], LINE_KEY),
        "int_nombre",
        "request",
        "failed",
    )
    request_order = CASE_ORDER.within("int_nombre", "request")
    with_previous = request_order.scan(
        timeline, before=previous(struct("failed", "ts_utc"))
    )
    is_retry = coalesce(
        col("before.failed")
        & (elapsed_micros("before.ts_utc", "ts_utc") <= to_micros(max_gap)),
        lit(False),
    )
    return (
        request_order.scan(
            with_previous, first=latest(when(~is_retry, struct(*LINE_KEY)))
        )
        .groupBy("first", "case_id", "int_nombre")
        .agg(
            count("*").alias("attempts"),
            F.min("ts_utc").alias("first_at"),
            F.max("ts_utc").alias("last_at"),
            bool_or(~col("failed")).alias("recovered"),
        )
        .where("attempts > 1")
        .select(
            "first.*",
            "case_id",
            "int_nombre",
            "attempts",
            "first_at",
            "last_at",
            "recovered",
        )
    )


def compare_releases(events: DataFrame) -> DataFrame:
    """Compute volume and error rate per deployed ``k8s_image``, alongside the previous image's error rate."""
    images = (
        events.where(is_timed() & isnotnull("k8s_image"))
        .groupBy("k8s_image")
        .agg(
            F.min("ts_utc").alias("first_seen"),
            count("*").alias("event_count"),
            countDistinct("case_id").alias("cases"),
            count_if(is_type(INTEGRATION)).alias("calls"),
            count_if(is_failed_call()).alias("failed_calls"),
            count_if(is_type(ENGINE_ERROR)).alias("engine_errors"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per release.
    release_window = Window.orderBy("first_seen", "k8s_image")
    return images.withColumn(
        "errors_per_1000", 1000 * col("engine_errors") / col("event_count")
    ).withColumns(
        {
            "previous_image": lag("k8s_image").over(release_window),
            "previous_errors_per_1000": lag("errors_per_1000").over(release_window),
        }
    )
