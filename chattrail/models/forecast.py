"""Forecast new cases per half hour using a daily seasonal profile scaled by a day-of-week factor."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    from_utc_timestamp,
    lit,
    map_from_arrays,
    pmod,
)

from chattrail.functions.times import (
    HALF_HOUR,
    floor_divide,
    period_number,
    period_start,
)
from chattrail.vocabulary import LOCAL_ZONE
from chattrail.workspace import stored

_SLOTS_PER_DAY = 48
# Smoothing kernel for the daily profile, keyed by offset in half-hour slots.
_SMOOTHING_WEIGHTS = {-1: 0.25, 0: 0.5, 1: 0.25}
# Pseudocount added to the numerator and denominator of a weekday factor, shrinking it towards 1 when data is sparse.
_PRIOR_CASES = 20


def _build_time_grid(
    slot_counts: DataFrame, start_slot: int, end_slot: int, time_zone: str
) -> DataFrame:
    """Return each slot in ``[start_slot, end_slot)`` with zero-filled ``cases``, local ``weekday`` and ``time_of_day``."""
    local_slot = period_number(
        from_utc_timestamp(period_start(col("slot"), HALF_HOUR), time_zone), HALF_HOUR
    )
    grid_df = (
        slot_counts.sparkSession.range(start_slot, end_slot)
        .toDF("slot")
        .join(slot_counts, "slot", "left")
        .fillna(0)
    )
    return grid_df.withColumns(
        {
            "weekday": floor_divide(local_slot, _SLOTS_PER_DAY) % 7,
            "time_of_day": local_slot % _SLOTS_PER_DAY,
        }
    )


def forecast_case_starts(
    summaries: DataFrame,
    cut_off: datetime,
    horizon: timedelta = timedelta(days=4),
    half_life: timedelta = timedelta(weeks=8),
    time_zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return forecast and actual case starts for each half hour of the ``horizon`` after ``cut_off``.

    The forecast uses all case starts before the cut-off, with exponentially decaying weights that halve every ``half_life``.
    """
    slot = period_number(col("started_at"), HALF_HOUR).alias("slot")
    slot_counts_df = stored(
        summaries.dropna(subset=["started_at"])
        .groupBy(slot)
        .agg(count("*").alias("cases"))
    )
    cut_off_slot = int(cut_off.timestamp() // HALF_HOUR.total_seconds())
    first_slot = (
        slot_counts_df.where(col("slot") < cut_off_slot).agg(F.min("slot")).first()[0]
    )
    decay_weight = F.pow(0.5, (cut_off_slot - col("slot")) / (half_life / HALF_HOUR))
    history_df = _build_time_grid(
        slot_counts_df,
        cut_off_slot if first_slot is None else first_slot,
        cut_off_slot,
        time_zone,
    ).withColumn("recency", decay_weight)

    kernel = map_from_arrays(
        lit(list(_SMOOTHING_WEIGHTS)), lit(list(_SMOOTHING_WEIGHTS.values()))
    )
    daily_profile_df = (
        history_df.select(
            "time_of_day", "cases", "recency", explode(kernel).alias("shift", "share")
        )
        .withColumn("weight", col("recency") * col("share"))
        .groupBy(
            pmod(col("time_of_day") + col("shift"), lit(_SLOTS_PER_DAY)).alias(
                "time_of_day"
            )
        )
        .agg((F.sum(col("cases") * col("weight")) / F.sum("weight")).alias("usual"))
    )
    observed, expected = (
        F.sum(col(name) * col("recency")) + _PRIOR_CASES for name in ("cases", "usual")
    )
    weekday_factors_df = (
        history_df.join(daily_profile_df, "time_of_day")
        .groupBy("weekday")
        .agg((observed / expected).alias("factor"))
    )

    forecast_df = (
        _build_time_grid(
            slot_counts_df, cut_off_slot, cut_off_slot + horizon // HALF_HOUR, time_zone
        )
        .join(daily_profile_df, "time_of_day", "left")
        .join(weekday_factors_df, "weekday", "left")
    )
    return forecast_df.fillna({"usual": 0.0, "factor": 1.0}).select(
        period_start(col("slot"), HALF_HOUR).alias("slot_start"),
        col("cases").alias("actual_cases"),
        (col("usual") * col("factor")).alias("forecast_cases"),
    )
