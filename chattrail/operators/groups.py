"""Ranks, totals and exact percentiles within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, row_number, struct, when

from chattrail.operators.ordered import Ordering, remaining_sum, running_sum

_VALUE_ORDER = Ordering(("_group",), ("_value",))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every input task before the shuffle, so a large group costs no more
    than a small one.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= limit)


def join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate that has one row per group, using null-safe key equality.

    Spark's skew join optimization applies only if both sides come directly from a shuffle, which an
    aggregate on the join keys does not. Joining on a struct of the keys re-enables it, at the cost
    of reshuffling the smaller side.
    """
    join_key = struct(*keys)
    joined = df.withColumn("_keys", join_key).join(
        groups.withColumn("_keys", join_key).drop(*keys), "_keys", how
    )
    return joined.drop("_keys")


def with_group_total(
    df: DataFrame, keys: Sequence[str], value: Column | str, output_col: str
) -> DataFrame:
    """Add the sum of ``value`` over each row's group. Avoids a window, which would send a whole group to one task."""
    return join_groups(df, df.groupBy(*keys).agg(F.sum(value).alias(output_col)), keys)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group. Partial aggregation reduces duplicates before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    first_row = min_by(struct(*value_cols), struct(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("_first")).select(*keys, "_first.*")


def with_percentiles(
    groups: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Add exact per-group percentiles of the integer column ``value_col`` of ``df`` to ``groups``.

    Percentile p of n values is the one at position ceil(p * n / 100) (nearest rank); it is null for a
    group without values. Rows are first counted per distinct value, and the counts are accumulated in
    slices, so no task holds a whole group. Key matching is null-safe.
    """
    group_key = struct(*keys).alias("_group")
    histogram = (
        df.where(col(value_col).isNotNull())
        .groupBy(group_key, col(value_col).alias("_value"))
        .count()
    )
    count = col("count")
    cumulative = col("through")
    remaining = col("beyond")
    ranked = _VALUE_ORDER.scan(
        _VALUE_ORDER.sliced_by_range(histogram),
        through=running_sum(count),
        beyond=remaining_sum(count),
    )
    percentiles = ranked.groupBy("_group").agg(
        *(
            F.min(
                when(
                    cumulative * 100 >= (cumulative + remaining) * percent,
                    col("_value"),
                )
            ).alias(name)
            for name, percent in percents.items()
        )
    )
    return (
        groups.select("*", group_key).join(percentiles, "_group", "left").drop("_group")
    )
