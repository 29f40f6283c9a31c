"""Sessionisation of case events by inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    from_utc_timestamp,
    greatest,
    lit,
    max_by,
    sequence,
    stack,
    struct,
    timestamp_micros,
    to_utc_timestamp,
    unix_micros,
)

from chattrail.functions.times import (
    elapsed_micros,
    local_day,
    to_micros,
    period_number,
    period_start,
)
from chattrail.operators.ordered import Ordering, running_sum
from chattrail.plans.events import is_failed_call, is_timed, is_user_message
from chattrail.vocabulary import LOCAL_ZONE
from chattrail.workspace import stored

SESSION_GAP = timedelta(minutes=30)

_DAY = timedelta(days=1)
_INTRADAY_ORDER = Ordering(("day",), ("at",))
_MINUTE_BITS = 26


def events_to_spans(events: DataFrame) -> DataFrame:
    """Convert each timestamped event to a single-event session span."""
    return events.where(is_timed()).select(
        "case_id",
        col("ts_utc").alias("session_start"),
        col("ts_utc").alias("session_end"),
        lit(1).cast("bigint").alias("event_count"),
        is_user_message().cast("bigint").alias("user_messages"),
        is_failed_call().cast("bigint").alias("failed_calls"),
    )


def _session_aggregates() -> list[Column]:
    counts = (
        F.sum(name).alias(name)
        for name in ("event_count", "user_messages", "failed_calls")
    )
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *counts,
    ]


def merge_spans(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge spans within each case that are at most ``gap`` apart.

    Spans that start in the same ``gap``-sized time bucket always belong to the same session, so they are
    pre-aggregated. The window then processes one row per case and bucket, regardless of event volume.
    """
    buckets = spans.groupBy(
        "case_id", period_number(col("session_start"), gap).alias("period")
    ).agg(*_session_aggregates())
    case_window = Window.partitionBy("case_id").orderBy("period")
    previous_end = F.max("session_end").over(
        case_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "after_pause", elapsed_micros(previous_end, "session_start") > to_micros(gap)
    )
    numbered = flagged.withColumn("session", count_if("after_pause").over(case_window))
    return (
        numbered.groupBy("case_id", "session")
        .agg(*_session_aggregates())
        .drop("session")
    )


def case_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session with its start time, end time and counts."""
    return merge_spans(events_to_spans(events), gap)


def daily_peak_concurrency(sessions: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return the active session count, peak concurrency and earliest peak time for each local day."""
    first_day, last_day = (
        period_number(from_utc_timestamp(column, zone), _DAY)
        for column in ("session_start", "session_end")
    )
    local_midnight = period_start(col("day"), _DAY)
    start_micros = unix_micros(
        greatest("session_start", to_utc_timestamp(local_midnight, zone))
    )
    end_micros = unix_micros("session_end") + 1
    changes = stored(
        sessions.withColumn("day", explode(sequence(first_day, last_day)))
        .select(
            "day",
            stack(lit(2), start_micros, lit(1), end_micros, lit(-1)).alias(
                "at", "change"
            ),
        )
        .groupBy("day", "at")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("opened")
        )
    )
    concurrency = _INTRADAY_ORDER.scan(
        _INTRADAY_ORDER.sliced_by_range(changes, _MINUTE_BITS),
        open=running_sum(col("change")),
    )
    return concurrency.groupBy(local_day(local_midnight, "UTC").alias("dia_real")).agg(
        F.sum("opened").alias("sessions"),
        F.max("open").alias("peak_open"),
        timestamp_micros(max_by("at", struct("open", -col("at")))).alias("peak_at"),
    )
