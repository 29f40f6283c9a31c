"""Health metrics for the integrations that the bot calls and for the bot's releases."""

from pyspark.sql import DataFrame, SparkSession

from chattrail.analytics import integrations, outages, variables
from chattrail.sources.archive import Archive
from chattrail.vocabulary import CONTEXT, INTEGRATION, VARIABLE, get_rule_ids


def _load_calls(spark: SparkSession, archive: str) -> DataFrame:
    return Archive(spark, archive).events(get_rule_ids(INTEGRATION))


def integration_health(spark: SparkSession, archive: str) -> DataFrame:
    """Return the daily call volume, error rate and latency of each integration."""
    return integrations.daily_health(_load_calls(spark, archive))


def approx_latency_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Return approximate latency percentiles by time of day."""
    return integrations.latency_by_time_of_day(_load_calls(spark, archive))


def top_error_reasons(spark: SparkSession, archive: str) -> DataFrame:
    """Return the five most common error reasons for each integration."""
    return integrations.top_error_reasons(_load_calls(spark, archive))


def slow_call_outliers(spark: SparkSession, archive: str) -> DataFrame:
    """Return calls with unusually high latency for their integration."""
    return integrations.find_slow_calls(_load_calls(spark, archive))


def integration_retries(spark: SparkSession, archive: str) -> DataFrame:
    """Return retry chains and whether each one recovered."""
    return integrations.find_retry_chains(_load_calls(spark, archive))


def integration_outages(spark: SparkSession, archive: str) -> DataFrame:
    """Return the periods in which most calls to an integration failed."""
    return outages.detect_outages(_load_calls(spark, archive))


def outage_exposed_cases(spark: SparkSession, archive: str) -> DataFrame:
    """Report the cases that each outage overlapped and affected."""
    return outages.compute_outage_impact(Archive(spark, archive).events())


def failed_call_context(spark: SparkSession, archive: str) -> DataFrame:
    """Return the business variable values as of each failed call."""
    return variables.get_failed_call_context(
        Archive(spark, archive).events(get_rule_ids(INTEGRATION, VARIABLE, CONTEXT))
    )


def release_comparison(spark: SparkSession, archive: str) -> DataFrame:
    """Compare the error rates of each deployed image with those of the previous one."""
    return integrations.compare_releases(Archive(spark, archive).events())
