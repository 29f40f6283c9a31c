"""Streaming jobs that keep the case status and session tables up to date, even when lines arrive out of order.

Both tables are partitioned by day, and each micro-batch reads and rewrites only the affected partitions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from chattrail.analytics import sessions
from chattrail.analytics.cases import outcome
from chattrail.functions.logic import any_of
from chattrail.functions.times import local_day, to_micros
from chattrail.plans.blocks import CASE_ORDER, get_named_block
from chattrail.plans.events import is_failed_call, is_rule, is_type, parse_events
from chattrail.sinks.tables import Receipt
from chattrail.streaming.job import StreamJob, build_foreach_batch_stream, claim
from chattrail.vocabulary import ENGINE_ERROR, FLOW_END, UNKNOWN_BLOCK
from chattrail.warehouse import Warehouse
from chattrail.workspace import cached

_STATUS_COLUMNS = (
    "case_id",
    "event_count",
    "failed_calls",
    "started_at",
    "ended_at",
    "last_block",
    "outcome",
)


def case_status(lines: DataFrame, warehouse: Warehouse, progress: str) -> StreamJob:
    """Build a stream that upserts one row per case: counts, first and last timestamps, last block and current outcome.

    Every aggregate is a count, min or max, kept in keyed state indefinitely because lines can arrive arbitrarily
    late. A row stays in the day partition it was assigned when the stream first saw the case.
    """
    transition = when(
        get_named_block().isNotNull(),
        struct(*CASE_ORDER.order, get_named_block().alias("block")),
    )
    status_df = (
        parse_events(lines)
        .withColumn(
            "sighting", struct(current_timestamp(), isnull("dia_real"), "dia_real")
        )
        .groupBy("case_id")
        .agg(
            count("*").alias("event_count"),
            count_if(is_failed_call()).alias("failed_calls"),
            count_if(is_type(ENGINE_ERROR)).alias("engine_errors"),
            F.max(is_rule(FLOW_END)).alias("completed"),
            F.min("ts_utc").alias("started_at"),
            F.max("ts_utc").alias("ended_at"),
            coalesce(F.max(transition)["block"], lit(UNKNOWN_BLOCK)).alias(
                "last_block"
            ),
            F.min("sighting")["dia_real"].alias("first_seen_day"),
        )
        .withColumn("outcome", outcome())
        .select(*_STATUS_COLUMNS, "first_seen_day")
    )
    table = warehouse.table("case_status", status_df.schema, "first_seen_day")
    claim(table, progress)

    def upsert_batch(updates_df: DataFrame, receipt: Receipt) -> None:
        table.upsert_once(updates_df, updates_df, ("case_id",), receipt)

    return build_foreach_batch_stream(
        status_df,
        upsert_batch,
        lambda: table.read().select(*_STATUS_COLUMNS),
        progress,
        has_state=True,
    )


def case_sessions(
    lines: DataFrame,
    warehouse: Warehouse,
    progress: str,
    session_gap: timedelta = sessions.SESSION_GAP,
) -> StreamJob:
    """Build a stream that upserts each case's sessions, including open ones. Late events can extend or merge sessions.

    The target table serves as the state. It is partitioned by start and end day, so partition pruning limits
    reads to the sessions near a batch's events, regardless of session length.
    """
    spans = sessions.events_to_spans(parse_events(lines))

    def with_partition_columns(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                f"{bound}_day": local_day(col(f"session_{bound}"))
                for bound in ("start", "end")
            }
        )

    table = warehouse.table(
        "case_sessions", with_partition_columns(spans).schema, "start_day", "end_day"
    )
    claim(table, progress)

    def upsert_batch(batch_df: DataFrame, receipt: Receipt) -> None:
        time_bounds = (
            timestamp_micros(
                unix_micros("session_start") + sign * to_micros(session_gap)
            )
            for sign in (-1, 1)
        )
        overlap_filters = (
            (col("end_day") >= first_day) & (col("start_day") <= last_day)
            for first_day, last_day in batch_df.select(*map(local_day, time_bounds))
            .distinct()
            .collect()
        )
        candidates_df = table.read().where(any_of([lit(False), *overlap_filters]))
        with (
            cached(
                candidates_df.join(
                    batch_df.select("case_id").distinct(), "case_id", "left_semi"
                )
            ) as existing_df,
            cached(
                with_partition_columns(
                    sessions.merge_spans(
                        batch_df.union(existing_df.select(*batch_df.columns)),
                        session_gap,
                    )
                )
            ) as merged_df,
        ):
            table.upsert_once(
                merged_df, existing_df, ("case_id", "session_start"), receipt
            )

    return build_foreach_batch_stream(
        spans, upsert_batch, lambda: table.read().drop(*table.partition_by), progress
    )
