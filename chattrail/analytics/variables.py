"""Change history and point-in-time values of each case's business variables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from chattrail.operators.ordered import (
    following,
    previous,
    remaining_sum,
    running_count,
)
from chattrail.operators.ranges import explode_range
from chattrail.plans.blocks import CASE_ORDER, build_case_timeline
from chattrail.plans.events import is_failed_call, is_timed, is_type
from chattrail.schemas import LINE_KEY
from chattrail.vocabulary import CONTEXT
from chattrail.workspace import stored

_VARIABLE_ORDER = CASE_ORDER.within("variable_name")


def _is_assignment() -> Column:
    return col("var_es_contexto") | is_type(CONTEXT)


def _variable_columns() -> list[Column]:
    return [
        coalesce("var_nombre", "ctx_variable").alias("variable_name"),
        coalesce("var_valor", "ctx_valor").alias("variable_value"),
    ]


def build_variable_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each case's variables, with version numbers and validity intervals."""
    timeline = build_case_timeline(
        events.where(is_timed() & _is_assignment()), *_variable_columns()
    )
    with_previous = _VARIABLE_ORDER.scan(
        timeline, old_value=previous(col("variable_value")), later=remaining_sum(lit(1))
    )
    changes = with_previous.where("old_value IS DISTINCT FROM variable_value")
    versions = _VARIABLE_ORDER.scan(
        changes,
        version_no=running_count(),
        successor=following(struct("ts_utc", "later")),
    )
    return versions.selectExpr(
        "case_id",
        "variable_name",
        "version_no",
        "variable_value",
        "ts_utc AS valid_from",
        "successor.ts_utc AS valid_to",
        "later - coalesce(successor.later, -1) AS assignments",
        "successor IS NULL AS is_current",
    )


def get_failed_call_context(events: DataFrame) -> DataFrame:
    """Return the value of every case variable as of each failed call.

    Failed calls are numbered within their case, so each assignment is valid for a range of call numbers.
    Exploding those ranges produces exactly the output rows and avoids a pairwise comparison of calls
    and assignments.
    """
    failed = col("failed")
    relevant_events = events.where(is_timed() & (_is_assignment() | is_failed_call()))
    timeline = build_case_timeline(
        relevant_events,
        "int_nombre",
        is_failed_call().alias("failed"),
        *_variable_columns()
    )
    with_counts = CASE_ORDER.scan(
        timeline,
        failures=running_count(failed),
        failures_ahead=remaining_sum(failed.cast("int")),
    )
    with_counts = stored(with_counts.where("failed OR failures_ahead > 0"))
    call_ranges = _VARIABLE_ORDER.scan(
        with_counts.where(~failed), replaced_after=following(col("failures"))
    ).selectExpr(
        "case_id",
        "variable_name",
        "variable_value",
        "ts_utc AS assigned_at",
        "failures + 1 AS first_call",
        "coalesce(replaced_after, failures + failures_ahead) AS last_call",
    )
    calls = with_counts.where(failed).select(
        *LINE_KEY, "case_id", "int_nombre", col("failures").alias("call_no")
    )
    call_context = calls.join(
        explode_range(call_ranges, "first_call", "last_call", "call_no"),
        ["case_id", "call_no"],
    )
    return call_context.select(
        *LINE_KEY,
        "case_id",
        "int_nombre",
        "variable_name",
        "variable_value",
        "assigned_at"
    )
