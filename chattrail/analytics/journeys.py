"""Path and funnel analysis of the blocks that cases visit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    countDistinct,
    count_if,
    desc,
    get,
    lag,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from chattrail import vocabulary as words
from chattrail.analytics.cases import (
    ABANDONED,
    OUTCOME_RULES,
    case_outcomes,
    last_block,
)
from chattrail.functions.times import elapsed_ms
from chattrail.operators.groups import join_groups, with_percentiles
from chattrail.operators.ordered import SLICE_COLUMN, following, previous, running_count
from chattrail.plans.blocks import (
    CASE_ORDER,
    get_named_block,
    forward_fill_blocks,
    build_case_timeline,
)
from chattrail.plans.events import is_rule, is_timed
from chattrail.workspace import stored

TRANSITION_RULES = tuple(words.BLOCK_MARKERS)
JOURNEY_RULES = (*TRANSITION_RULES, *OUTCOME_RULES)

_ISSUE_RULES = {
    "fallbacks": words.FALLBACK,
    "loops": words.LOOP,
    "rule_errors": words.RULE_ERROR,
    "api_errors": words.API_ERROR,
    "dead_ends": words.DEAD_END,
}


def build_journey_timeline(events: DataFrame) -> DataFrame:
    """Build a timeline of path and outcome events; ``block`` is set on timestamped transitions to a named block."""
    return build_case_timeline(
        events.where(is_rule(*JOURNEY_RULES)),
        "rule_no",
        when(is_timed(), get_named_block()).alias("block"),
    )


def get_visit_starts(timeline: DataFrame) -> DataFrame:
    """Return the transitions that start a visit, with the block they ``came_from``. A jump and its step are one visit."""
    transitions = CASE_ORDER.scan(
        timeline.where("block IS NOT NULL"), came_from=previous(col("block"))
    )
    return transitions.where("came_from IS DISTINCT FROM block")


def build_visits(timeline: DataFrame) -> DataFrame:
    """Return each case's numbered visits, with the next block and the dwell time before entering it."""
    numbered = CASE_ORDER.scan(
        get_visit_starts(timeline),
        visit_no=running_count(),
        successor=following(struct("block", "ts_utc")),
    )
    return numbered.select(
        "case_id",
        "visit_no",
        "block",
        col("ts_utc").alias("entered_at"),
        col("successor.block").alias("next_block"),
        elapsed_ms("ts_utc", "successor.ts_utc").alias("dwell_ms"),
    )


def count_block_issues(events: DataFrame) -> DataFrame:
    """Count cases, fallbacks, loops, errors and drop-offs per block."""
    timeline = build_case_timeline(events, "rule_no", get_named_block().alias("named"))
    issue_counts = (
        forward_fill_blocks(timeline, block=col("named"))
        .groupBy("block")
        .agg(
            countDistinct("case_id").alias("cases"),
            *(
                count_if(is_rule(rule_no)).alias(name)
                for name, rule_no in _ISSUE_RULES.items()
            ),
        )
    )
    abandoned = case_outcomes(timeline, last_block(col("named")).alias("block")).where(
        col("outcome") == ABANDONED
    )
    block_stats = issue_counts.join(
        abandoned.groupBy("block").agg(count("*").alias("drop_offs")), "block", "left"
    ).fillna(0)
    return block_stats.withColumn("drop_off_rate", col("drop_offs") / col("cases"))


def top_paths(timeline: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the top paths of four consecutive blocks by case count, with the number of completed cases."""
    path_columns = ["block_1", "block_2", "block_3", "block_4"]
    hops = stored(
        build_visits(timeline)
        .where("next_block IS NOT NULL")
        .select("case_id", "visit_no", "block", "next_block")
    )
    second_half = hops.withColumn("visit_no", col("visit_no") - 2).toDF(
        "case_id", "visit_no", *path_columns[2:]
    )
    case_paths = (
        hops.toDF("case_id", "visit_no", *path_columns[:2])
        .join(second_half, ["case_id", "visit_no"])
        .groupBy("case_id", *path_columns)
        .count()
    )
    totals = (
        join_groups(case_paths, case_outcomes(timeline), ["case_id"])
        .groupBy(*path_columns)
        .agg(
            F.sum("count").alias("occurrences"),
            count("*").alias("cases"),
            count_if("completed").alias("completed_cases"),
        )
    )
    sort_keys = [desc("cases"), desc("occurrences"), *path_columns]
    return (
        totals.orderBy(*sort_keys)
        .limit(top_n)
        .select(row_number().over(Window.orderBy(*sort_keys)).alias("place"), "*")
    )


def _select_funnel_candidates(visits: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Filter each slice to the visits that could match a funnel step.

    Any step may be the next one expected when a slice begins. For each such ``start``, only one visit per
    remaining step can match: the first visit to that step's block after the previous step's match.
    """
    position = CASE_ORDER.position
    slice_window = Window.partitionBy("case_id", SLICE_COLUMN)
    match_positions = []
    for step, block in enumerate(steps):
        first_matches = {}
        for start in range(step + 1):
            is_after_previous = (
                position > col(f"hit_{start}_{step - 1}") if start < step else lit(True)
            )
            first_matches[f"hit_{start}_{step}"] = F.min(
                when(is_after_previous & (col("block") == block), position)
            ).over(slice_window)
        visits = visits.withColumns(first_matches)
        match_positions += map(col, first_matches)
    return visits.where(position.isin(*match_positions))


def _match_funnel_steps(candidates: DataFrame, blocks: Column) -> DataFrame:
    """Return one row per case and step reached, with its zero-based ``pos`` and ``elapsed`` ms since the first step."""

    def match_next_step(step_times: Column, visit: Column) -> Column:
        is_next = visit["block"] == get(blocks, size(step_times))
        return when(is_next, array_append(step_times, visit["ts_utc"])).otherwise(
            step_times
        )

    sorted_visits = sort_array(collect_list(struct(*CASE_ORDER.order, "block")))
    timestamps = aggregate(
        sorted_visits, array().cast("array<timestamp>"), match_next_step
    )
    return (
        candidates.groupBy("case_id")
        .agg(timestamps.alias("times"))
        .select(get("times", 0).alias("began"), posexplode("times"))
        .select("pos", elapsed_ms("began", "col").alias("elapsed"))
    )


def compute_funnel(timeline: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Count the cases that reach each funnel step in order, with their median time since the first step."""
    blocks = lit(list(steps))
    visits = get_visit_starts(timeline).where(col("block").isin(*steps))
    matched_steps = stored(
        _match_funnel_steps(_select_funnel_candidates(visits, steps), blocks)
    )
    all_steps = timeline.sparkSession.range(1, numPartitions=1).select(
        posexplode(blocks).alias("pos", "block")
    )
    step_counts = all_steps.join(
        matched_steps.groupBy("pos").agg(count("*").alias("cases")), "pos", "left"
    ).fillna(0)
    return with_percentiles(
        step_counts, matched_steps, ["pos"], "elapsed", {"median_ms": 50}
    ).select(
        (col("pos") + 1).alias("step_no"),
        "block",
        "cases",
        try_divide("cases", lag("cases").over(Window.orderBy("pos"))).alias(
            "conversion"
        ),
        "median_ms",
    )
