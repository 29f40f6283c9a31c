"""Predictive and unsupervised models. Predictive models train on data before a cutoff and score the rest."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from chattrail.analytics.cases import case_summaries
from chattrail.analytics.dialogue import misunderstood_inputs
from chattrail.analytics.journeys import TRANSITION_RULES
from chattrail.models import abandonment, forecast, intents, routing, templates, topics
from chattrail.models.journey_clusters import cluster_journeys
from chattrail.queries.flow import MAIN_MENU
from chattrail.sources.archive import Archive
from chattrail.streaming.scoring import abandonment_scores
from chattrail.warehouse import Warehouse
from chattrail.workspace import new_scratch_path

# Local midnight at the start of 13 March 2025.
CUT_OFF = datetime(2025, 3, 13, 5, tzinfo=UTC)


def abandonment_model(
    spark: SparkSession,
    archive: str,
    cutoff: datetime = CUT_OFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save the abandonment model, then score the cases from the cutoff onward."""
    decision_points = abandonment.build_decision_points(
        Archive(spark, archive).events()
    )
    is_training = col("decided_at") < cutoff
    model = abandonment.train(
        decision_points.where(is_training),
        model_path or new_scratch_path(spark, "model"),
    )
    return abandonment.with_risk(model, decision_points.where(~is_training))


def stream_saved_model_scores(
    spark: SparkSession,
    archive: str,
    cutoff: datetime = CUT_OFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save the abandonment model, then load it in a stream to score each case at its first user message."""
    model_path = model_path or new_scratch_path(spark, "model")
    abandonment_model(spark, archive, cutoff, model_path)
    lines = Archive(spark, archive).line_stream()
    return abandonment_scores(
        lines, Warehouse.scratch(spark), new_scratch_path(spark, "progress"), model_path
    ).final_rows()


def free_text_routing_model(
    spark: SparkSession,
    archive: str,
    cutoff: datetime = CUT_OFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save the main menu routing model, then route the requests from the cutoff onward."""
    requests = routing.routed_requests(Archive(spark, archive).events(), MAIN_MENU)
    is_training = col("ts_utc") < cutoff
    model = routing.train(
        requests.where(is_training), model_path or new_scratch_path(spark, "model")
    )
    return routing.route(model, requests.where(~is_training).drop("ts_utc"))


def traffic_forecast(
    spark: SparkSession, archive: str, cutoff: datetime = CUT_OFF
) -> DataFrame:
    """Return forecast and actual counts of new cases per half hour over a four-day horizon."""
    return forecast.forecast_case_starts(
        case_summaries(Archive(spark, archive).events()), cutoff
    )


def journey_clusters(spark: SparkSession, archive: str) -> DataFrame:
    """Assign each conversation to one of eight journey clusters."""
    return cluster_journeys(Archive(spark, archive).events(TRANSITION_RULES))


def message_template_mining(spark: SparkSession, archive: str) -> DataFrame:
    """Mine templates from unclassified messages and propose a rule for each, with ``needles`` as a JSON array."""
    return templates.mine_templates(Archive(spark, archive).records()).withColumn(
        "needles", to_json("needles")
    )


def fallback_topic_discovery(spark: SparkSession, archive: str) -> DataFrame:
    """Group the user inputs that the bot failed to understand into topics."""
    return topics.discover_topics(
        misunderstood_inputs(Archive(spark, archive).events())
    )


def fallback_intents(spark: SparkSession, archive: str) -> DataFrame:
    """Infer the intent of each fallback turn from how users rephrase the same request."""
    return intents.discover_intents(Archive(spark, archive).table("fallback_turns"))
