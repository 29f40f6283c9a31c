"""Streaming jobs that enrich events with their case's active block and append them to a table."""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnotnull,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from chattrail import vocabulary as words
from chattrail.functions.classify import may_match
from chattrail.functions.text import rest_of_last_line
from chattrail.plans.blocks import ARRIVAL_ORDER
from chattrail.plans.events import is_rule, is_timed, parse_events
from chattrail.plans.records import with_record_fields, with_rule, with_time_columns
from chattrail.schemas import LINE_KEY
from chattrail.sinks.tables import Receipt, Table
from chattrail.sources.deliveries import delivery_day
from chattrail.sources.envelopes import (
    MESSAGE_ONLY_SCHEMA,
    LandingFolder,
    numbered_batch,
)
from chattrail.sources.lines import number_lines_within_splits
from chattrail.streaming.block_tracker import (
    IDLE_TIMEOUT,
    BlockTracker,
    EventTimeTracker,
)
from chattrail.streaming.job import StreamJob, build_foreach_batch_stream, claim
from chattrail.warehouse import Warehouse

ONE_STEP_FILES_PER_BATCH = 50

Tracker = BlockTracker | EventTimeTracker

_ONE_STEP_RULES = tuple(
    rule for rule in words.RULES if rule.number in (words.STEP, words.INVOCATION)
)
_RUN_BITS = 10


def repartition_by_line_runs(events: DataFrame) -> DataFrame:
    """Repartition events evenly, keeping runs of consecutive lines together so they can be pre-aggregated per case.

    The key references every column, so consumers that select different columns can still reuse the shuffle.
    """
    run_hash = xxhash64("source_file", shiftright("line_no", _RUN_BITS))
    return events.repartition(
        when(col("line_no") >= 0, run_hash).otherwise(xxhash64(*events.columns))
    )


def track_blocks(
    events: DataFrame,
    tracker: Tracker,
    table: Table,
    progress: str,
    prepare_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamJob:
    """Build a stream that applies ``prepare_batch``, adds the tracker's columns and appends the events to ``table``."""

    def append_batch(batch_df: DataFrame, receipt: Receipt) -> None:
        table.append_once(lambda: tracker.attach(prepare_batch(batch_df)), receipt)

    claim(table, progress)
    # The events and their per-case summaries reuse this shuffle, so the source is read and parsed once.
    shuffled_df = repartition_by_line_runs(events)
    # Re-alias the columns, or the union leaves an extra projection under one branch and prevents shuffle reuse.
    combined_df = shuffled_df.toDF(*shuffled_df.columns).unionByName(
        tracker.opening_rows(shuffled_df), allowMissingColumns=True
    )
    return build_foreach_batch_stream(
        combined_df, append_batch, table.read, progress, has_state=True
    )


def _build_output_schema(events: DataFrame, tracker: Tracker) -> StructType:
    return StructType(
        [*events.schema.fields, *StructType.fromDDL(tracker.added_columns).fields]
    )


def _read_steps_and_calls(lines: DataFrame) -> DataFrame:
    """Parse block steps and invocations. Other lines are kept with a null ``case_id``, and most skip parsing."""
    message = col("message")
    is_event = isnotnull("rule_no")
    candidates = lines.select(
        *LINE_KEY, when(may_match(message, _ONE_STEP_RULES), message).alias("message")
    )
    block = when(
        is_rule(words.STEP),
        rest_of_last_line(col("msg_text"), words.BLOCK_MARKERS[words.STEP]),
    )
    return with_time_columns(
        with_rule(with_record_fields(candidates), _ONE_STEP_RULES)
    ).select(
        *LINE_KEY,
        "message",
        when(is_event, col("case_id")).alias("case_id"),
        "ts_utc",
        "msg_text",
        "dia_real",
        "event_type",
        block.alias("nav_bloque"),
    )


def _track_steps_and_calls(
    df: DataFrame,
    number_lines: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    progress: str,
    idle_limit: timedelta,
) -> StreamJob:
    def filter_and_timestamp(events: DataFrame) -> DataFrame:
        return events.where("case_id IS NOT NULL").withColumn(
            "ingestion_timestamp", current_timestamp()
        )

    tracker = BlockTracker(unknown="Unknown", idle_limit=idle_limit)
    table = warehouse.table(
        "steps_and_calls",
        _build_output_schema(filter_and_timestamp(df), tracker),
        "dia_real",
    )
    return track_blocks(
        df,
        tracker,
        table,
        progress,
        lambda batch_df: filter_and_timestamp(number_lines(batch_df)),
    )


def steps_and_calls(
    lines: DataFrame,
    warehouse: Warehouse,
    progress: str,
    idle_limit: timedelta = IDLE_TIMEOUT,
) -> StreamJob:
    """Build a single lightweight stream from log lines to block steps and invocations with their active block."""
    events = _read_steps_and_calls(lines).where("case_id IS NOT NULL")
    return _track_steps_and_calls(
        events, lambda batch_df: batch_df, warehouse, progress, idle_limit
    )


def build_one_step_stream(
    landing: LandingFolder,
    warehouse: Warehouse,
    progress: str,
    files_per_batch: int = ONE_STEP_FILES_PER_BATCH,
    idle_limit: timedelta = IDLE_TIMEOUT,
) -> StreamJob:
    """Build the ``steps_and_calls`` stream directly from landed files, reading only each envelope's message."""
    lines = _read_steps_and_calls(
        number_lines_within_splits(
            landing.read_stream(files_per_batch, MESSAGE_ONLY_SCHEMA)
        )
    )
    return replace(
        _track_steps_and_calls(lines, numbered_batch, warehouse, progress, idle_limit),
        source=landing.path,
    )


def active_blocks(
    lines: DataFrame,
    warehouse: Warehouse,
    progress: str,
    idle_limit: timedelta = IDLE_TIMEOUT,
) -> StreamJob:
    """Build a stream of each event's active block. State size is bounded by the cases seen within ``idle_limit``."""
    events = parse_events(lines).select(
        *LINE_KEY, "case_id", "ts_utc", "dia_real", "nav_bloque"
    )
    tracker = BlockTracker(idle_limit=idle_limit)
    table = warehouse.table(
        "active_blocks",
        _build_output_schema(events.drop("nav_bloque"), tracker),
        "dia_real",
    )
    return track_blocks(events, tracker, table, progress)


def blocks_on_arrival(
    lines: DataFrame,
    warehouse: Warehouse,
    progress: str,
    idle_limit: timedelta = IDLE_TIMEOUT,
) -> StreamJob:
    """Build a stream of each event's block as of its daily delivery. Written rows are never updated.

    The output is the same if a micro-batch contains several complete deliveries, such as when catching up.
    """
    events = parse_events(lines).select(
        *LINE_KEY, "case_id", delivery_day(), "ts_utc", "nav_bloque"
    )
    tracker = BlockTracker(ARRIVAL_ORDER, idle_limit=idle_limit)
    table = warehouse.table(
        "blocks_on_arrival",
        _build_output_schema(events.drop("nav_bloque"), tracker),
        "delivery_day",
    )
    return track_blocks(events, tracker, table, progress)


def blocks_with_idle_expiry(
    lines: DataFrame,
    warehouse: Warehouse,
    progress: str,
    idle_limit: timedelta = IDLE_TIMEOUT,
) -> StreamJob:
    """Build a stream of blocks for timestamped events, resetting a case after an event-time gap over ``idle_limit``."""
    events = (
        parse_events(lines)
        .where(is_timed())
        .select(*LINE_KEY, "case_id", "ts_utc", "dia_real", "nav_bloque")
    )
    tracker = EventTimeTracker(idle_limit)
    table = warehouse.table(
        "blocks_with_idle_expiry",
        _build_output_schema(events.drop("nav_bloque"), tracker),
        "dia_real",
    )
    job = track_blocks(
        events, tracker, table, progress, partial(tracker.opened, progress)
    )
    return replace(job, writer=job.writer.outputMode("append"), empty_batches=True)
