"""Score live conversations with a saved abandonment model as soon as the first user message arrives."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, sort_array
from pyspark.sql.types import StructType

from chattrail.functions.times import local_day
from chattrail.models import abandonment
from chattrail.operators.groups import join_groups
from chattrail.plans.blocks import CASE_ORDER
from chattrail.plans.events import is_timed, is_user_message, parse_events
from chattrail.sinks.tables import Receipt
from chattrail.streaming.job import StreamJob, build_foreach_batch_stream, claim
from chattrail.warehouse import Warehouse

_SIGNALS_SCHEMA = "case_id string, signal int, dia_real string"
_SCORES_SCHEMA = "case_id string, decided_at timestamp, source_file string, line_no bigint, risk double, dia_real string"


def _find_decision_points(
    events: DataFrame, scored_cases: DataFrame, existing_signals: DataFrame
) -> DataFrame:
    """Return each unscored case's first user message with the signals up to it, including ``existing_signals``."""
    first_messages = (
        events.where("speaks")
        .groupBy("case_id")
        .agg(F.min(CASE_ORDER.position).alias("point"))
    )
    decision_points = first_messages.join(scored_cases, "case_id", "left_anti")
    events_until_decision = join_groups(events, decision_points, ["case_id"]).where(
        CASE_ORDER.position <= col("point")
    )
    return (
        events_until_decision.select(
            "case_id", "point", explode("signals").alias("signal")
        )
        .unionByName(
            decision_points.join(
                existing_signals.select("case_id", "signal").hint("merge"), "case_id"
            )
        )
        .groupBy("case_id", "point")
        .agg(sort_array(collect_set("signal")).alias("signals"))
        .select(
            "case_id",
            "signals",
            "point.*",
            local_day(col("point.ts_utc")).alias("dia_real"),
        )
        .withColumnRenamed("ts_utc", "decided_at")
    )


def _get_pending_signals(events: DataFrame, scored_cases: DataFrame) -> DataFrame:
    """Return the signals of unscored cases, deduplicated per case and day."""
    unscored_events = events.select("case_id", "ts_utc", "signals").join(
        scored_cases, "case_id", "left_anti"
    )
    day = local_day(col("ts_utc")).alias("dia_real")
    return unscored_events.select(
        "case_id", explode("signals").alias("signal"), day
    ).distinct()


def abandonment_scores(
    lines: DataFrame, warehouse: Warehouse, progress: str, model_path: str
) -> StreamJob:
    """Append each case's risk score in the micro-batch containing its first user message. Inference only.

    If batches arrive in case order, the result matches scoring the full history. State is kept in tables:
    ``abandonment_scores`` identifies scored cases, and ``abandonment_signals`` stores the signals of the rest.
    """
    model = PipelineModel.load(model_path)
    scores_table = warehouse.table(
        "abandonment_scores", StructType.fromDDL(_SCORES_SCHEMA), "dia_real"
    )
    signals_table = warehouse.table(
        "abandonment_signals", StructType.fromDDL(_SIGNALS_SCHEMA), "dia_real"
    )
    claim(scores_table, progress)
    claim(signals_table, progress)
    events = parse_events(lines).where(is_timed())
    event_signals = events.select(
        *CASE_ORDER.columns,
        is_user_message().alias("speaks"),
        abandonment.signals().alias("signals")
    )

    def read_scored_cases() -> DataFrame:
        """Read the scored case IDs with a shuffle hash join hint.

        Spark underestimates the size of a single-column projection and would otherwise broadcast all of them.
        """
        return scores_table.read().select("case_id").hint("shuffle_hash")

    def score_batch(batch_df: DataFrame) -> DataFrame:
        # Populate the cache first; otherwise both sides of the join would parse the batch.
        batch_df.count()
        return abandonment.with_risk(
            model,
            _find_decision_points(batch_df, read_scored_cases(), signals_table.read()),
        )

    def append_batch(batch_df: DataFrame, receipt: Receipt) -> None:
        scores_table.append_once(lambda: score_batch(batch_df), receipt.part("scores"))
        signals_table.append_once(
            lambda: _get_pending_signals(batch_df, read_scored_cases()),
            receipt.part("signals"),
        )

    return build_foreach_batch_stream(
        event_signals,
        append_batch,
        lambda: scores_table.read().drop("dia_real"),
        progress,
    )
