"""Detect integration outages and measure their impact on cases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    row_number,
    struct,
)

from chattrail.functions.times import HALF_HOUR, period_number, period_start
from chattrail.operators.ordered import Ordering, running_sum
from chattrail.plans.events import is_failed_call, is_rule
from chattrail.vocabulary import FLOW_END
from chattrail.workspace import stored

MIN_CALLS = 5

_OUTAGE_KEYS = ["int_nombre", "first_slot"]
_SLOT_ORDER = Ordering(("sign",), ("slot",))


def is_mostly_failing() -> Column:
    """Check whether a period's ``calls`` reach ``MIN_CALLS`` and at least half are ``failed_calls``."""
    return (col("calls") >= MIN_CALLS) & (2 * col("failed_calls") >= col("calls"))


def _assign_time_slots(events: DataFrame) -> DataFrame:
    slot = period_number(col("ts_utc"), HALF_HOUR)
    return events.select(
        "case_id",
        "int_nombre",
        slot.alias("slot"),
        is_failed_call().alias("failed"),
        is_rule(FLOW_END).alias("completed"),
    )


def _find_outage_slots(slotted_events: DataFrame) -> DataFrame:
    """Return the failing half-hour slots, each with the ``first_slot`` and exclusive ``end_slot`` of its outage.

    The window functions process at most 48 rows per integration and day.
    """
    failing_slots = (
        slotted_events.dropna(subset=["int_nombre", "slot"])
        .groupBy("int_nombre", "slot")
        .agg(count("*").alias("calls"), count_if("failed").alias("failed_calls"))
        .where(is_mostly_failing())
    )
    runs = failing_slots.withColumn(
        "run",
        col("slot")
        - row_number().over(Window.partitionBy("int_nombre").orderBy("slot")),
    )
    outage_window = Window.partitionBy("int_nombre", "run")
    return runs.withColumns(
        {
            "first_slot": F.min("slot").over(outage_window),
            "end_slot": F.max("slot").over(outage_window) + 1,
        }
    )


def detect_outages(events: DataFrame) -> DataFrame:
    """Find each integration's runs of consecutive half-hour slots in which at least half of its calls failed."""
    runs = _find_outage_slots(_assign_time_slots(events)).groupBy(
        "int_nombre",
        period_start(col("first_slot"), HALF_HOUR).alias("outage_start"),
        period_start(col("end_slot"), HALF_HOUR).alias("outage_end"),
    )
    return runs.agg(
        F.sum("calls").alias("calls"), F.sum("failed_calls").alias("failed_calls")
    )


def _explode_signed_slots(positive_slot: Column, negative_slot: Column) -> Column:
    return inline(
        array(
            *(
                struct(lit(sign).alias("sign"), slot.alias("slot"))
                for sign, slot in ((1, positive_slot), (-1, negative_slot))
            )
        )
    )


def _count_open_cases(cases: DataFrame, outage_slots: DataFrame) -> DataFrame:
    """Count cases started before an outage's end minus those ended before its start; running totals avoid a range join."""
    outage_bounds = outage_slots.where("slot = first_slot").select(
        *_OUTAGE_KEYS, _explode_signed_slots(col("end_slot"), col("first_slot"))
    )
    case_bounds = cases.dropna(subset=["began"]).select(
        "completed", _explode_signed_slots(col("began") + 1, col("ended") + 1)
    )
    slot_counts = stored(
        case_bounds.unionByName(
            outage_bounds.select("sign", "slot"), allowMissingColumns=True
        )
        .groupBy("sign", "slot")
        .agg(
            count("completed").alias("cases"), count_if("completed").alias("completed")
        )
    )
    running_totals = _SLOT_ORDER.scan(
        _SLOT_ORDER.sliced_by_range(slot_counts),
        open_cases=running_sum(col("cases")),
        open_completed=running_sum(col("completed")),
    )
    signed_sums = (
        F.sum(col("sign") * col(name)).alias(name)
        for name in ("open_cases", "open_completed")
    )
    return (
        outage_bounds.join(running_totals, ["sign", "slot"])
        .groupBy(*_OUTAGE_KEYS)
        .agg(*signed_sums)
    )


def compute_outage_impact(events: DataFrame) -> DataFrame:
    """Count the cases open during each outage, those with a failed call in it, and how many of each completed."""
    slotted_events = stored(_assign_time_slots(events))
    outage_slots = stored(_find_outage_slots(slotted_events))
    cases = slotted_events.groupBy("case_id").agg(
        F.min("slot").alias("began"),
        F.max("slot").alias("ended"),
        bool_or("completed").alias("completed"),
    )
    affected_counts = (
        slotted_events.where("failed")
        .join(outage_slots, ["int_nombre", "slot"])
        .select(*_OUTAGE_KEYS, "case_id")
        .distinct()
        .join(cases, "case_id")
        .groupBy(*_OUTAGE_KEYS)
        .agg(
            count("*").alias("hit_cases"), count_if("completed").alias("hit_completed")
        )
    )
    outage_start = period_start(col("first_slot"), HALF_HOUR).alias("outage_start")
    return (
        _count_open_cases(cases, outage_slots)
        .join(affected_counts, _OUTAGE_KEYS)
        .select(
            "int_nombre",
            outage_start,
            "open_cases",
            "hit_cases",
            "open_completed",
            "hit_completed",
        )
    )
