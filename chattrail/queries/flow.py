"""Queries on case paths, block transitions and drop-offs in the conversation flow."""

from pyspark.sql import DataFrame, SparkSession

from chattrail.analytics import block_sets, flow_graph, journeys
from chattrail.analytics.journeys import (
    JOURNEY_RULES,
    TRANSITION_RULES,
    build_journey_timeline,
)
from chattrail.sources.archive import Archive

GREETING, FAREWELL = "Bienvenida", "Despedida"
MAIN_MENU = "Menú principal"
PAYMENT_JOURNEY = (
    MAIN_MENU,
    "Pago inicio",
    "Pago medio",
    "Pago cobro",
    "Pago confirmado",
)


def _load_move_timeline(spark: SparkSession, archive: str) -> DataFrame:
    return build_journey_timeline(Archive(spark, archive).events(TRANSITION_RULES))


def _load_journey_timeline(spark: SparkSession, archive: str) -> DataFrame:
    return build_journey_timeline(Archive(spark, archive).events(JOURNEY_RULES))


def block_visits(spark: SparkSession, archive: str) -> DataFrame:
    """Return each case's path as numbered block visits with dwell times."""
    return journeys.build_visits(_load_move_timeline(spark, archive))


def block_transitions(spark: SparkSession, archive: str) -> DataFrame:
    """Return the flow graph's edges with transition counts, shares and durations."""
    return flow_graph.transitions(_load_move_timeline(spark, archive))


def block_trouble(spark: SparkSession, archive: str) -> DataFrame:
    """Count fallbacks, loops, errors and drop-offs per block."""
    return journeys.count_block_issues(Archive(spark, archive).events())


def top_block_paths(spark: SparkSession, archive: str) -> DataFrame:
    """Return the 50 most frequent four-block paths."""
    return journeys.top_paths(_load_journey_timeline(spark, archive))


def block_funnel(spark: SparkSession, archive: str) -> DataFrame:
    """Count the cases that reach each step of the payment funnel."""
    return journeys.compute_funnel(_load_move_timeline(spark, archive), PAYMENT_JOURNEY)


def error_block_sets(spark: SparkSession, archive: str) -> DataFrame:
    """Return frequent block sets and the strength of their association with engine errors."""
    return block_sets.find_frequent_block_sets(
        Archive(spark, archive).events(JOURNEY_RULES)
    )


def block_reachability(spark: SparkSession, archive: str) -> DataFrame:
    """Return each block's hop distance from the greeting and farewell blocks."""
    return flow_graph.compute_reachability(
        _load_move_timeline(spark, archive), GREETING, FAREWELL
    )


def flow_cycles(spark: SparkSession, archive: str) -> DataFrame:
    """Return groups of blocks that form frequently traversed cycles."""
    return flow_graph.find_cycles(_load_move_timeline(spark, archive))


def block_completion_odds(spark: SparkSession, archive: str) -> DataFrame:
    """Return the probability of successful completion and the expected remaining visits from each block."""
    return flow_graph.compute_outcome_probabilities(
        _load_journey_timeline(spark, archive)
    )
