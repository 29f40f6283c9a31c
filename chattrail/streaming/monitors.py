"""Streaming jobs that monitor the bot: traffic counts, error-rate alerts and failed calls followed by errors.

None of them uses a watermark, which would drop late data and delay the latest results. The traffic counts
keep one state row per half hour and event type; the other jobs keep state in their own day-partitioned tables.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    try_sum,
    window,
)

from chattrail import vocabulary as words
from chattrail.analytics.ingestion import is_late
from chattrail.analytics.outages import is_mostly_failing
from chattrail.functions.times import (
    elapsed_micros,
    elapsed_ms,
    local_day,
    to_micros,
    period_number,
)
from chattrail.operators.expectations import DROP, Expectation, QualityLog
from chattrail.plans.events import is_failed_call, is_timed, is_type, parse_events
from chattrail.schemas import LINE_KEY
from chattrail.sinks.tables import Receipt
from chattrail.streaming.job import StreamJob, build_foreach_batch_stream, claim
from chattrail.warehouse import Warehouse
from chattrail.workspace import cached

ALERT_RULES = (
    Expectation("alerts", "has_time", "ts_utc IS NOT NULL", DROP),
    Expectation("alerts", "on_time", "NOT is_late", DROP),
)


def half_hour_counts(
    lines: DataFrame, warehouse: Warehouse, progress: str
) -> StreamJob:
    """Count events per local half hour and event type, updating the counts when late data arrives."""
    keys = ("dia_real", "intervalo_30min", "event_type")
    counts = (
        parse_events(lines)
        .where(is_timed())
        .groupBy(*keys)
        .agg(
            count("*").alias("event_count"),
            count_if(is_failed_call()).alias("failed_calls"),
            try_sum(coalesce("int_duracion_ms", lit(0))).alias("call_ms"),
            F.max("ts_utc").alias("last_event_at"),
        )
    )
    table = warehouse.table("half_hour_counts", counts.schema, "dia_real")
    claim(table, progress)

    def upsert_batch(updated_counts: DataFrame, receipt: Receipt) -> None:
        table.upsert_once(updated_counts, updated_counts, keys, receipt)

    return build_foreach_batch_stream(
        counts, upsert_batch, table.read, progress, has_state=True
    )


def error_rate_alerts(
    lines: DataFrame,
    warehouse: Warehouse,
    progress: str,
    length: str = "30 minutes",
    slide: str = "10 minutes",
) -> StreamJob:
    """Emit one alert per integration and sliding window in which most calls fail.

    An alert is written as soon as its window qualifies and is updated as calls arrive; it is deleted if later
    successes clear it. Calls that arrive too late to act on, or have no timestamp, are counted and dropped.
    """
    monitor = QualityLog()
    calls = monitor.expect(
        parse_events(lines, words.CALL_FORMS).withColumn("is_late", is_late()),
        *ALERT_RULES,
    )
    windowed_calls = calls.select(
        "int_nombre", window("ts_utc", length, slide), is_failed_call().alias("failed")
    ).select(
        "int_nombre",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        local_day(col("window.start")).alias("dia_real"),
        lit(1).cast("bigint").alias("calls"),
        col("failed").cast("bigint").alias("failed_calls"),
    )
    keys = ["int_nombre", "window_start"]
    sum_columns = ("calls", "failed_calls")

    def aggregate_windows(partial_counts: DataFrame) -> DataFrame:
        totals = partial_counts.groupBy(*keys, "window_end", "dia_real").agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        )
        return totals.withColumn("error_rate", col("failed_calls") / col("calls"))

    schema = aggregate_windows(windowed_calls).schema
    windows_table, alerts_table = (
        warehouse.table(f"error_rate_{name}", schema, "dia_real")
        for name in ("windows", "alerts")
    )
    claim(windows_table, progress)

    def upsert_batch(batch_df: DataFrame, receipt: Receipt) -> None:
        with cached(aggregate_windows(batch_df)) as batch_counts:
            existing_counts = windows_table.read_partitions_of(batch_counts).join(
                batch_counts, keys, "left_semi"
            )
            with cached(
                aggregate_windows(batch_counts.unionByName(existing_counts))
            ) as updated_counts:
                # Write the windows table last so that a replayed batch still reads the previous counts.
                alerts_table.upsert_once(
                    updated_counts.where(is_mostly_failing()),
                    updated_counts,
                    keys,
                    receipt.part("alerts"),
                )
                windows_table.upsert_once(
                    updated_counts, updated_counts, keys, receipt.part("windows")
                )

    return build_foreach_batch_stream(
        windowed_calls,
        upsert_batch,
        lambda: alerts_table.read().drop("dia_real"),
        progress,
        monitor,
        cache=False,
    )


def _select_failed_calls(signals: DataFrame) -> DataFrame:
    calls = signals.where(is_type(words.INTEGRATION))
    return calls.selectExpr(
        "source_file AS call_file",
        "line_no AS call_line",
        "case_id",
        "int_nombre",
        "ts_utc AS called_at",
        "dia_real",
    )


def _join_calls_to_errors(
    calls: DataFrame, errors: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Range-join failed calls to the errors that follow within ``max_delay``, keyed on case and time bucket.

    A call's errors fall in its own bucket or the next. Bucketing spreads a skewed case across partitions.
    """
    call_period = period_number(col("called_at"), max_delay)
    calls = _select_failed_calls(calls).withColumn(
        "period", explode(array(call_period, call_period + 1))
    )
    errors = errors.where(is_type(words.ENGINE_ERROR)).withColumn(
        "period", period_number(col("ts_utc"), max_delay)
    )
    candidate_pairs = calls.join(
        errors.select("case_id", "period", "ts_utc", "err_type", *LINE_KEY),
        ["case_id", "period"],
    )
    return candidate_pairs.where(
        elapsed_micros("called_at", "ts_utc").between(0, to_micros(max_delay))
    ).select(
        "call_file",
        "call_line",
        col("source_file").alias("error_file"),
        col("line_no").alias("error_line"),
        "err_type",
        elapsed_ms("called_at", "ts_utc").alias("delay_ms"),
        "dia_real",
    )


def call_error_pairs(
    lines: DataFrame,
    warehouse: Warehouse,
    progress: str,
    max_delay: timedelta = timedelta(seconds=60),
) -> StreamJob:
    """Match each failed call to subsequent engine errors in its case within ``max_delay`` (at most one day).

    Either side can arrive arbitrarily late, so both are appended to a day-partitioned table, and each batch is
    joined against that table's neighbouring day partitions. The matches table is also append-only. The result
    left-joins the two tables, so calls with no matching error yet have null error columns.
    """
    events = parse_events(
        lines, words.get_rule_ids(words.INTEGRATION, words.ENGINE_ERROR)
    )
    signals = events.where(
        is_timed() & (is_failed_call() | is_type(words.ENGINE_ERROR))
    ).select(
        *LINE_KEY,
        "case_id",
        "ts_utc",
        "event_type",
        "int_nombre",
        "err_type",
        "dia_real",
    )
    signals_table = warehouse.table("failure_signals", signals.schema, "dia_real")
    matches_table = warehouse.table(
        "failure_matches",
        _join_calls_to_errors(signals, signals, max_delay).schema,
        "dia_real",
    )
    claim(signals_table, progress)

    def match_and_append(batch_df: DataFrame, receipt: Receipt) -> None:
        candidate_days = array(
            *(
                local_day(col("ts_utc") + offset)
                for offset in (-max_delay, timedelta(0), max_delay)
            )
        )
        existing_signals = signals_table.read_partitions_of(
            batch_df.select(explode(candidate_days).alias("dia_real"))
        )
        new_matches = _join_calls_to_errors(
            batch_df, batch_df.unionByName(existing_signals), max_delay
        ).union(_join_calls_to_errors(existing_signals, batch_df, max_delay))
        matches_table.append_once(new_matches, receipt.part("matches"))
        signals_table.append_once(batch_df, receipt.part("signals"))

    def read_pairs() -> DataFrame:
        joined_df = _select_failed_calls(signals_table.read()).join(
            matches_table.read(), ["call_file", "call_line"], "left"
        )
        return joined_df.select(
            "call_file",
            "call_line",
            "error_file",
            "error_line",
            "case_id",
            "int_nombre",
            "err_type",
            "delay_ms",
        )

    return build_foreach_batch_stream(signals, match_and_append, read_pairs, progress)
