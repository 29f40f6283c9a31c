"""Track each case's active block across micro-batches.

Passing events to a stateful function would send every row through Python, and all rows of a high-volume
case to one task. Instead, each input task pre-aggregates its events into one small summary per case.
The stateful operator updates its state from these summaries and emits the previous state as an
*opening row* that sorts before the case's events. Within the micro-batch, blocks are then
forward-filled with the same sliced window that batch jobs use.

Calling a stateful function costs far more than processing a summary, so cases are hashed into a fixed
number of *shards*. Cases in the same shard share one call and one state row.

Streaming and batch results match as long as a case's events arrive in order. A late event is never dropped;
it is assigned the block that is known when it arrives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    session_window,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from chattrail.folders import Folder
from chattrail.functions.times import to_micros, period_number
from chattrail.operators.ordered import SLICE_COLUMN, Ordering, previous
from chattrail.plans.blocks import CASE_ORDER, get_target_block, forward_fill_blocks
from chattrail.streaming.notes import (
    pre_aggregate,
    encode_sortable_payload,
    extract_payload_column,
    extract_payload,
)
from chattrail.vocabulary import UNKNOWN_BLOCK

IDLE_TIMEOUT = timedelta(hours=24)

_IS_EVENT = "line_no IS NOT NULL"
# State is keyed by shard, so this value must not change for the lifetime of a checkpoint.
_NUM_SHARDS = 1024
_SHARD_STATE_SCHEMA = "case_id array<string>, block array<string>, seen_ms array<bigint>, expires_ms array<bigint>"
# The watermark starts at the Unix epoch, so shift session times to put every parseable timestamp after it.
_CLOCK_OFFSET_MICROS = to_micros(timedelta(days=2000 * 365))


def _update_block_state(
    num_order_cols: int,
    idle_ms: int,
    shard: tuple,
    summaries: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Emit each case's block at the start of each period, and save its latest block to state.

    Activity resets a case's expiry. The shard times out at its earliest expiry, so it is called even without input.
    """
    now_ms = state.getCurrentProcessingTimeMs()
    case_states = {case_id: entry for case_id, *entry in zip(*(state.getOption or ()))}
    latest_transitions, opening_rows = {}, []
    for pdf in () if state.hasTimedOut else summaries:
        for case_id, period, transition in zip(
            *(pdf[name].tolist() for name in ("case_id", "period", "move"))
        ):
            latest_transitions[case_id, period] = max(
                transition, latest_transitions.get((case_id, period), "")
            )
    for (case_id, period), transition in sorted(latest_transitions.items()):
        block, last_seen_ms, _ = case_states.get(case_id, (None, now_ms, None))
        if now_ms - last_seen_ms > idle_ms:
            block = None
        if block:
            opening_rows.append((case_id, period or None, block))
        case_states[case_id] = (
            extract_payload(transition, num_order_cols) or block,
            now_ms,
            now_ms + idle_ms,
        )
    if active_cases := [
        (case_id, *entry)
        for case_id, entry in case_states.items()
        if entry[-1] >= now_ms
    ]:
        state_columns = tuple(map(list, zip(*active_cases)))
        state.update(state_columns)
        state.setTimeoutDuration(max(min(state_columns[-1]) - now_ms, 1))
    else:
        state.remove()
    if opening_rows:
        yield pd.DataFrame(opening_rows, columns=["case_id", "period", "nav_bloque"])


@dataclass(frozen=True)
class BlockTracker:
    """Keeps each case's block in state until the case has been idle for ``idle_limit`` of processing time.

    ``period`` optionally names a string column that increases with the sort order, such as the day. A case then
    gets one opening row per period, so ``attach`` can process each period independently.
    """

    order: Ordering = CASE_ORDER
    unknown: str = UNKNOWN_BLOCK
    idle_limit: timedelta = IDLE_TIMEOUT
    period: str | None = None

    added_columns = "active_block string"

    @property
    def _period(self) -> Column:
        return coalesce(self.period, lit("")) if self.period else lit("")

    def opening_rows(self, events: DataFrame) -> DataFrame:
        """Return the stream of opening rows, ignoring events with a null ``case_id``."""
        transition = coalesce(
            encode_sortable_payload(events, self.order, get_target_block()), lit("")
        )
        opening_rows = (
            pre_aggregate(
                events.select(
                    "case_id", self._period.alias("period"), transition.alias("move")
                ),
                move="max",
            )
            .where("case_id IS NOT NULL")
            .withColumn("shard", pmod(xxhash64("case_id"), lit(_NUM_SHARDS)))
            .groupBy("shard")
            .applyInPandasWithState(
                partial(
                    _update_block_state,
                    len(self.order.order),
                    to_micros(self.idle_limit) // 1000,
                ),
                "case_id string, period string, nav_bloque string",
                _SHARD_STATE_SCHEMA,
                "update",
                GroupStateTimeout.ProcessingTimeTimeout,
            )
        )
        return (
            opening_rows.withColumnRenamed("period", self.period)
            if self.period
            else opening_rows.drop("period")
        )

    def attach(
        self, batch_df: DataFrame, sample_df: DataFrame | None = None
    ) -> DataFrame:
        """Forward-fill ``active_block`` over a batch of events and opening rows, and return only the events."""
        sliced_df = self.order.sliced(batch_df, sample_df).withColumn(
            "_period", self._period
        )
        filled_df = forward_fill_blocks(
            sliced_df,
            self.order.within("_period"),
            self.unknown,
            active_block=get_target_block(),
        )
        return filled_df.where(_IS_EVENT).drop(SLICE_COLUMN, "_period")

    def memory(self, spark: SparkSession, checkpoint_dir: str) -> DataFrame:
        """Read each tracked case's block, last-seen time and expiry from the checkpoint's state store."""
        shard_states = (
            spark.read.format("statestore")
            .load(checkpoint_dir)
            .select("value.groupState.*")
        )
        return shard_states.select(inline(arrays_zip(*shard_states.columns))).select(
            "case_id",
            coalesce("block", lit(self.unknown)).alias("active_block"),
            timestamp_millis("seen_ms").alias("last_seen_at"),
            timestamp_millis("expires_ms").alias("expires_at"),
        )


@dataclass(frozen=True)
class EventTimeTracker:
    """Resets a case's block after a gap of more than ``idle_limit`` between its timestamped events.

    Processing time is not used, so replays are deterministic. A case's state is evicted once the stream's
    event time is ``idle_limit`` past the case's last event.

    State is held in a session window, which avoids a Python call per case. The window only emits closed sessions,
    in append mode, so ``opened`` reads the opening rows from the state saved by the previous micro-batch.
    """

    idle_limit: timedelta = IDLE_TIMEOUT

    added_columns = "fresh_start boolean, active_block string"

    def opening_rows(self, events: DataFrame) -> DataFrame:
        """Return the stream of closed sessions, which ``opened`` replaces with the sessions that were still open."""
        # No gap within a period of length idle_limit can exceed the limit, so its first and last timestamps suffice.
        summaries = events.select(
            "case_id",
            period_number(col("ts_utc"), self.idle_limit).alias("period"),
            unix_micros("ts_utc").alias("first"),
            unix_micros("ts_utc").alias("last"),
            coalesce(
                encode_sortable_payload(events, CASE_ORDER, get_target_block()), lit("")
            ).alias("move"),
        )
        time_bounds = array(
            *(
                timestamp_micros(col(bound) + _CLOCK_OFFSET_MICROS)
                for bound in ("first", "last")
            )
        )
        return (
            pre_aggregate(summaries, first="min", last="max", move="max")
            .select("case_id", "move", explode(time_bounds).alias("clock"))
            .withWatermark("clock", "1 millisecond")
            .groupBy(
                "case_id",
                session_window("clock", f"{to_micros(self.idle_limit)} microseconds"),
            )
            .agg(F.max("move").alias("_move"))
            .select(struct("case_id", "_move").alias("_closed"))
        )

    def opened(self, checkpoint_dir: str, batch_df: DataFrame) -> DataFrame:
        """Return the micro-batch's events plus an opening row for each case in the previously committed state."""
        spark = batch_df.sparkSession
        events = batch_df.where(_IS_EVENT).drop("_closed")
        if not Folder(spark, f"{checkpoint_dir}/commits").names() or events.isEmpty():
            return events.withColumn("last_seen", lit(None).cast("bigint"))
        sessions = spark.read.format("statestore").load(checkpoint_dir)
        session_end = unix_micros("value.session_window.end")
        opening_rows = sessions.groupBy(col("key.case_id").alias("case_id")).agg(
            extract_payload_column(
                max_by("value.max", session_end), len(CASE_ORDER.order)
            ).alias("nav_bloque"),
            (
                F.max(session_end) - _CLOCK_OFFSET_MICROS - to_micros(self.idle_limit)
            ).alias("last_seen"),
        )
        return events.unionByName(opening_rows, allowMissingColumns=True)

    def attach(self, batch_df: DataFrame) -> DataFrame:
        """Add ``fresh_start`` and ``active_block`` to a batch of events and opening rows; return only the events."""
        event_micros = unix_micros("ts_utc")
        lagged_df = CASE_ORDER.scan(
            CASE_ORDER.sliced(batch_df),
            before=previous(coalesce(event_micros, "last_seen")),
        )
        is_new_session = coalesce(
            event_micros - col("before") > to_micros(self.idle_limit), lit(True)
        )
        block_update = coalesce(
            get_target_block(), when(col("fresh_start"), UNKNOWN_BLOCK)
        )
        filled_df = forward_fill_blocks(
            lagged_df.withColumn("fresh_start", is_new_session),
            active_block=block_update,
        )
        return filled_df.where(_IS_EVENT).drop(SLICE_COLUMN, "before", "last_seen")
