"""Queries on conversations, messages and users."""

from pyspark.sql import DataFrame, SparkSession

from chattrail.analytics import cases, dialogue, households, variables
from chattrail.jobs.audit import write_audit_sample
from chattrail.sources.archive import Archive
from chattrail.vocabulary import CONTEXT, INTEGRATION, VARIABLE, get_rule_ids
from chattrail.warehouse import Warehouse


def case_summaries(spark: SparkSession, archive: str) -> DataFrame:
    """Return one summary row per conversation."""
    return cases.case_summaries(Archive(spark, archive).events())


def daily_outcomes(spark: SparkSession, archive: str) -> DataFrame:
    """Return completion metrics per day and customer segment, with a seven-day trend."""
    return cases.daily_outcomes(case_summaries(spark, archive))


def repeat_contacts(spark: SparkSession, archive: str) -> DataFrame:
    """Return cases opened within a day of the same user's previous case."""
    return cases.find_repeat_contacts(case_summaries(spark, archive))


def audit_case_sample(spark: SparkSession, archive: str) -> DataFrame:
    """Sample ten cases per day and outcome, write their events for manual review, and return the sampled cases."""
    sampled_cases, _ = write_audit_sample(
        Archive(spark, archive).events(), Warehouse.scratch(spark)
    )
    return sampled_cases


def case_transcripts(spark: SparkSession, archive: str) -> DataFrame:
    """Return a readable transcript of each case."""
    return dialogue.build_transcripts(Archive(spark, archive).events())


def bot_reply_latency(spark: SparkSession, archive: str) -> DataFrame:
    """Return the bot's reply latency per turn and the portion spent in integration calls."""
    return dialogue.reply_latency(
        Archive(spark, archive).events(get_rule_ids(VARIABLE, INTEGRATION))
    )


def fallback_inputs(spark: SparkSession, archive: str) -> DataFrame:
    """Return the ten inputs that most often triggered a fallback in each block."""
    return dialogue.top_fallback_inputs(Archive(spark, archive).events())


def frequent_user_inputs(spark: SparkSession, archive: str) -> DataFrame:
    """Return inputs that each account for at least 0.5% of typed user messages."""
    return dialogue.frequent_inputs(
        Archive(spark, archive).events(get_rule_ids(VARIABLE))
    )


def variable_history(spark: SparkSession, archive: str) -> DataFrame:
    """Return the history of each case's business variables as validity intervals."""
    return variables.build_variable_history(
        Archive(spark, archive).events(get_rule_ids(VARIABLE, CONTEXT))
    )


def linked_user_ids(spark: SparkSession, archive: str) -> DataFrame:
    """Group device and account IDs into households based on shared cases."""
    return households.link_user_ids(Archive(spark, archive).records())
