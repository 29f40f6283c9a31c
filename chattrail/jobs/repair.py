"""Correct the active blocks affected by late-arriving events in the enriched and fact tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from chattrail.operators.groups import join_groups
from chattrail.plans.blocks import (
    CASE_ORDER,
    get_target_block,
    forward_fill_blocks,
    build_case_timeline,
)
from chattrail.plans.events import is_type
from chattrail.plans.facts import build_facts
from chattrail.schemas import LINE_KEY
from chattrail.sinks.tables import BATCH_JOBS, Receipt, Table
from chattrail.vocabulary import NAVIGATION
from chattrail.workspace import stored

_REPLAY_COLUMNS = ("nav_bloque", "dia_real", "event_type")


def _compute_changes(enriched: DataFrame, late_events: DataFrame) -> DataFrame:
    """Compute inserts and updates by replaying only the affected cases and the columns that determine a block."""
    history = enriched.select(
        *CASE_ORDER.columns, *_REPLAY_COLUMNS, col("active_block").alias("old_block")
    )
    affected_history = stored(
        join_groups(
            history, late_events.select("case_id").distinct(), ["case_id"], "left_semi"
        )
    )
    new_events = late_events.select(*CASE_ORDER.columns, *_REPLAY_COLUMNS).join(
        affected_history, list(LINE_KEY), "left_anti"
    )
    timeline = build_case_timeline(
        affected_history.unionByName(new_events, allowMissingColumns=True),
        *_REPLAY_COLUMNS,
        "old_block"
    )
    changed_events = forward_fill_blocks(timeline, new_block=get_target_block()).where(
        "old_block IS DISTINCT FROM new_block"
    )
    change_type = when(isnull("old_block"), "insert").otherwise("update")
    return changed_events.select(
        *LINE_KEY,
        "case_id",
        "dia_real",
        "event_type",
        change_type.alias("change"),
        "old_block",
        "new_block"
    )


def merge_late_events(
    enriched: Table, late_events: DataFrame, receipt: Receipt
) -> DataFrame:
    """Upsert parsed late events, leaving the table as if they had arrived on time.

    Returns the change log, with one row per inserted or updated event. Unchanged partitions are not
    rewritten, and events already in the table are ignored. ``late_events`` is read several times and
    should be materialized. To resume an interrupted merge, call again with the same ``receipt``.

    Rejects tables that a stream writes or reads; correct their facts with ``rebuild_fact_partitions``.
    """
    enriched.refuse_if_streamed()
    enriched.claim(BATCH_JOBS)
    changes = stored(_compute_changes(enriched.read(), late_events))

    def with_new_block(events: DataFrame, change_type: str) -> DataFrame:
        blocks = changes.where(col("change") == change_type).select(
            *LINE_KEY, col("new_block").alias("active_block")
        )
        return (
            events.drop("active_block")
            .join(blocks, list(LINE_KEY))
            .select(*enriched.schema.names)
        )

    upserts = with_new_block(late_events, "insert").union(
        with_new_block(enriched.read_partitions_of(changes), "update")
    )
    enriched.upsert_once(stored(upserts), changes, LINE_KEY, receipt)
    return changes.drop("event_type")


def rebuild_fact_partitions(
    events: DataFrame, facts: Table, days: Collection[str]
) -> None:
    """Rebuild the fact partitions for ``days`` from parsed logs, correcting the blocks assigned at ingestion.

    From other days, only each case's last navigation event is needed. ``events`` is read twice and should be
    materialized, as the parsed table is. Days that produce no facts are left unchanged. Run this between
    runs of the streaming pipeline.
    """
    day = coalesce("dia_real", lit(""))
    is_target_day = col("dia_real").isin(*days)
    lookback_events = events.where(~day.isin(*days) & (day < max(days, default="")))
    nav_events = lookback_events.where(
        is_type(NAVIGATION) & get_target_block().isNotNull()
    )
    last_nav_event = CASE_ORDER.last_value(
        struct(*CASE_ORDER.columns, *_REPLAY_COLUMNS)
    )
    last_nav_events = (
        nav_events.groupBy("case_id", "dia_real")
        .agg(last_nav_event.alias("last"))
        .select("last.*")
    )
    history = events.where(is_target_day).unionByName(
        last_nav_events, allowMissingColumns=True
    )
    facts.replace_partitions(build_facts(history).where(is_target_day))
