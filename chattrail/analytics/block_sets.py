"""Frequent itemsets of visited blocks and their association with engine errors."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    get,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    try_divide,
    when,
)

from chattrail.plans.blocks import get_named_block
from chattrail.plans.events import is_timed, is_type
from chattrail.vocabulary import ENGINE_ERROR
from chattrail.workspace import stored


def _case_count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("cases", "error_cases")]


def find_frequent_block_sets(
    events: DataFrame, one_in: int = 50, max_size: int = 3
) -> DataFrame:
    """Find all sets of up to ``max_size`` blocks with support of at least ``1 / one_in``, and their error lift.

    Infrequent blocks are pruned first. At most ``one_in`` times the average number of blocks per case can remain,
    regardless of the largest case. Cases with the same remaining blocks are aggregated into one weighted basket.
    Itemsets are then extended one block at a time, pruning infrequent candidates at each level (Apriori).
    """
    block = when(is_timed(), get_named_block())
    is_error = is_type(ENGINE_ERROR)
    # A row with a null block marks a case that has engine errors.
    case_blocks = stored(
        events.where(block.isNotNull() | is_error)
        .select("case_id", block.alias("block"))
        .distinct()
    )
    cases = case_blocks.groupBy("case_id").agg(
        count("block").alias("blocks"), bool_or(isnull("block")).alias("errs")
    )
    total_cases, error_cases = (
        cases.where("blocks > 0").agg(count("*"), count_if("errs")).first()
    )
    is_frequent = col("cases") * one_in >= total_cases

    frequent_blocks = stored(
        case_blocks.dropna()
        .groupBy("block")
        .agg(count("*").alias("cases"))
        .where(is_frequent)
    )
    pruned = case_blocks.join(frequent_blocks, "block", "left_semi").unionByName(
        case_blocks.where("block IS NULL")
    )
    baskets = (
        pruned.groupBy("case_id")
        .agg(
            sort_array(collect_list("block")).alias("rest"),
            bool_or(isnull("block")).alias("errs"),
        )
        .groupBy("rest")
        .agg(count("*").alias("cases"), count_if("errs").alias("error_cases"))
    )
    prefixes = stored(baskets).withColumn("blocks", array().cast("array<string>"))
    levels = []
    for _ in range(max_size):
        candidates = prefixes.select("*", posexplode("rest")).select(
            array_append("blocks", col("col")).alias("blocks"),
            F.slice("rest", col("pos") + 2, size("rest")).alias("rest"),
            "cases",
            "error_cases",
        )
        levels.append(
            stored(
                candidates.groupBy("blocks")
                .agg(*_case_count_aggregates())
                .where(is_frequent)
            )
        )
        prefixes = candidates.join(levels[-1].select("blocks"), "blocks", "left_semi")

    lift = try_divide(
        col("error_cases") / col("cases"), lit(error_cases / max(total_cases, 1))
    )
    block_columns = (
        get("blocks", index).alias(f"block_{index + 1}") for index in range(max_size)
    )
    return reduce(DataFrame.union, levels).select(
        *block_columns, "cases", "error_cases", lift.alias("lift")
    )
