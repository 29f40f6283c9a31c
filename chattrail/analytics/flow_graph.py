"""Graph analysis of the observed flow, with blocks as nodes and transitions as edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, countDistinct

from chattrail.analytics.cases import OUTCOMES, case_outcomes
from chattrail.analytics.journeys import get_visit_starts, build_visits
from chattrail.operators.graphs import compute_hop_counts, strongly_connected_components
from chattrail.operators.groups import with_percentiles, with_group_total
from chattrail.operators.walks import compute_absorption_probabilities
from chattrail.plans.blocks import CASE_ORDER
from chattrail.workspace import stored


def transitions(timeline: DataFrame) -> DataFrame:
    """Return each edge's transition and case counts, share of its source block's exits, and median dwell time."""
    edge_keys = ["from_block", "to_block"]
    exited_visits = build_visits(timeline).where("next_block IS NOT NULL")
    case_transitions = stored(
        exited_visits.selectExpr(
            "block AS from_block", "next_block AS to_block", "case_id", "dwell_ms"
        )
    )
    counts = case_transitions.groupBy(*edge_keys).agg(
        count("*").alias("transitions"), countDistinct("case_id").alias("cases")
    )
    shares = with_group_total(
        counts, ["from_block"], "transitions", "exits"
    ).selectExpr(*counts.columns, "transitions / exits AS share")
    return with_percentiles(
        shares, case_transitions, edge_keys, "dwell_ms", {"median_dwell_ms": 50}
    )


def _count_transitions(timeline: DataFrame) -> DataFrame:
    """Count transitions from ``src`` to ``dst`` as ``weight``; ``src`` is null for a case's first visit."""
    return (
        get_visit_starts(timeline)
        .groupBy(col("came_from").alias("src"), col("block").alias("dst"))
        .agg(count("*").alias("weight"))
    )


def _build_nodes_and_edges(timeline: DataFrame) -> tuple[DataFrame, DataFrame]:
    transition_counts = stored(_count_transitions(timeline))
    return transition_counts.select(
        col("dst").alias("node")
    ).distinct(), transition_counts.where("src IS NOT NULL")


def compute_reachability(
    timeline: DataFrame, entry_block: str, exit_block: str
) -> DataFrame:
    """Compute each block's shortest hop counts from the entry and to the exit; null means no path exists."""
    hops = compute_hop_counts(
        *_build_nodes_and_edges(timeline), entry_block, exit_block
    )
    return hops.selectExpr(
        "node AS block", "forward AS hops_from_entry", "backward AS hops_to_exit"
    )


def find_cycles(timeline: DataFrame, one_in: int = 20) -> DataFrame:
    """Find strongly connected components over edges with at least ``1 / one_in`` of their source block's exits."""
    nodes, edges = _build_nodes_and_edges(timeline)
    frequent_edges = with_group_total(edges, ["src"], "weight", "exits").where(
        col("weight") * one_in >= col("exits")
    )
    return strongly_connected_components(nodes, frequent_edges).selectExpr(
        "node AS block", "group_name", "group_size", "group_size > 1 AS in_cycle"
    )


def compute_outcome_probabilities(timeline: DataFrame) -> DataFrame:
    """Compute outcome probabilities and expected remaining visits per block, modelling the flow as a Markov chain."""
    final_states = case_outcomes(
        timeline, CASE_ORDER.last_value(col("block")).alias("src")
    )
    terminal_edges = final_states.groupBy("src", col("outcome").alias("ending")).agg(
        count("*").alias("weight")
    )
    edges = stored(
        _count_transitions(timeline)
        .unionByName(terminal_edges, allowMissingColumns=True)
        .where("src IS NOT NULL")
    )
    probability_exprs = (f"{name} AS p_{name}" for name in OUTCOMES)
    return compute_absorption_probabilities(edges, OUTCOMES).selectExpr(
        "node AS block",
        "weight AS visits",
        *probability_exprs,
        "length AS expected_visits",
    )
