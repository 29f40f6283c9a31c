"""Ingestion lag and the effect of late-arriving log lines on streaming block attribution."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, countDistinct, count_if, lit

from chattrail.functions.times import elapsed_micros, floor_divide, to_micros, utc_date
from chattrail.operators.groups import with_percentiles
from chattrail.plans.blocks import (
    ARRIVAL_ORDER,
    CASE_ORDER,
    get_target_block,
    forward_fill_blocks,
)
from chattrail.plans.events import is_timed, is_type
from chattrail.vocabulary import INTEGRATION
from chattrail.workspace import stored

ALLOWED_LATENESS = timedelta(hours=2)


def is_late(allowed_lateness: timedelta = ALLOWED_LATENESS) -> Column:
    """Check whether a line's ingestion lag exceeds ``allowed_lateness``. Lines without a timestamp are not late."""
    return coalesce(
        elapsed_micros("ts_utc", "landed_at") > to_micros(allowed_lateness), lit(False)
    )


def ingestion_lag(
    records: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Count timestamped records, files and late records per landing day and pod, with median and max lag in seconds."""
    keys = ("landed_day", "pod_name")
    lags = stored(
        records.where(is_timed()).select(
            utc_date(col("landed_at")).alias("landed_day"),
            "pod_name",
            "source_file",
            is_late(allowed_lateness).alias("is_late"),
            floor_divide(elapsed_micros("ts_utc", "landed_at"), 1_000_000).alias(
                "lag_s"
            ),
        )
    )
    totals = lags.groupBy(*keys).agg(
        count("*").alias("records"),
        countDistinct("source_file").alias("files"),
        count_if("is_late").alias("late_records"),
        F.max("lag_s").alias("max_lag_s"),
    )
    lag_stats = with_percentiles(totals, lags, keys, "lag_s", {"median_lag_s": 50})
    return lag_stats.select(
        *keys, "records", "files", "late_records", "median_lag_s", "max_lag_s"
    )


def block_drift(events: DataFrame) -> DataFrame:
    """Count events and calls per local day whose block differs between arrival order and event-time order.

    A stream fed with daily deliveries misattributes these rows, so the counts show which days need repair.
    """
    with_delivery_day = events.withColumn("delivery_day", utc_date(col("landed_at")))
    projected = stored(
        with_delivery_day.select(
            *ARRIVAL_ORDER.columns, "dia_real", "event_type", "nav_bloque"
        )
    )
    with_true_blocks = stored(
        forward_fill_blocks(CASE_ORDER.sliced(projected), true_block=get_target_block())
    )
    with_both_blocks = forward_fill_blocks(
        ARRIVAL_ORDER.sliced(with_true_blocks),
        ARRIVAL_ORDER,
        known_block=get_target_block(),
    )
    is_call = is_type(INTEGRATION)
    is_misattributed = col("known_block") != col("true_block")
    return with_both_blocks.groupBy("dia_real").agg(
        count("*").alias("event_count"),
        count_if(is_misattributed).alias("misplaced_events"),
        count_if(is_call).alias("calls"),
        count_if(is_call & is_misattributed).alias("misplaced_calls"),
    )
