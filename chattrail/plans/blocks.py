"""Derive the active block of a case at each of its events, over a bounded event history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, when

from chattrail.operators.ordered import SLICE_COLUMN, Ordering, latest
from chattrail.plans.events import is_rule
from chattrail.vocabulary import BLOCK_MARKERS, UNKNOWN_BLOCK
from chattrail.workspace import stored

# Many events share a millisecond timestamp, so source file and line number break ties.
CASE_ORDER = Ordering(("case_id",), ("ts_utc", "source_file", "line_no"))
# The order in which events arrive when daily deliveries are streamed.
ARRIVAL_ORDER = Ordering(CASE_ORDER.keys, ("delivery_day", *CASE_ORDER.order))


def get_target_block() -> Column:
    """Return the block that an event moves its case to, including fixed descriptions, or null if there is none."""
    return nullif(col("nav_bloque"), lit(""))


def get_named_block() -> Column:
    """Return the actual flow block named by a step or jump event, or null otherwise."""
    return when(is_rule(*BLOCK_MARKERS), get_target_block())


def build_case_timeline(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Materialize the ordering columns plus ``columns`` and slice the events for ``CASE_ORDER.scan``."""
    return CASE_ORDER.sliced(stored(events.select(*CASE_ORDER.columns, *columns)))


def forward_fill_blocks(
    timeline: DataFrame,
    ordering: Ordering = CASE_ORDER,
    default_block: str = UNKNOWN_BLOCK,
    **block_exprs: Column
) -> DataFrame:
    """Add one column per expression, forward-filled within each case. Leading nulls become ``default_block``."""
    filled = ordering.scan(
        timeline, **{name: latest(expr) for name, expr in block_exprs.items()}
    )
    return filled.withColumns(
        {name: coalesce(name, lit(default_block)) for name in block_exprs}
    )


def with_active_block(events: DataFrame, ordering: Ordering = CASE_ORDER) -> DataFrame:
    """Add ``active_block`` to ``events``, which should already be materialized or cached."""
    return forward_fill_blocks(
        ordering.sliced(events), ordering, active_block=get_target_block()
    ).drop(SLICE_COLUMN)
