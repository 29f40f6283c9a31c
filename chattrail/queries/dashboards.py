"""Traffic and audience metrics for the dashboards."""

from pyspark.sql import DataFrame, SparkSession

from chattrail.analytics import audience, dashboards, sessions
from chattrail.plans.facts import facts_without_block
from chattrail.sources.archive import Archive
from chattrail.vocabulary import INTEGRATION, NAVIGATION, get_rule_ids
from chattrail.warehouse import Warehouse


def half_hour_traffic(spark: SparkSession, archive: str) -> DataFrame:
    """Return a gap-filled traffic time series at half-hour intervals in local time."""
    return dashboards.half_hour_traffic(
        facts_without_block(Archive(spark, archive).events())
    )


def fact_rollup(spark: SparkSession, archive: str) -> DataFrame:
    """Roll up facts by day, category and concept, including the grand total."""
    return dashboards.fact_rollup(facts_without_block(Archive(spark, archive).events()))


def block_integration_failures(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize each integration's calls and failures by calling block."""
    return dashboards.block_integration_failures(
        Archive(spark, archive).events(get_rule_ids(NAVIGATION, INTEGRATION))
    )


def peak_open_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Return the peak number of concurrent sessions per day."""
    return sessions.daily_peak_concurrency(
        sessions.case_sessions(Archive(spark, archive).events())
    )


def approx_active_users(spark: SparkSession, archive: str) -> DataFrame:
    """Write daily sketches and use them to estimate daily and weekly distinct users and cases."""
    sketches = audience.daily_sketches(Archive(spark, archive).events())
    table = Warehouse.scratch(spark).table(
        "daily_sketches", sketches.schema, "dia_real"
    )
    table.replace(sketches)
    return audience.estimate_daily_audience(table.read())
