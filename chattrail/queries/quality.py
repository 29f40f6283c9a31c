"""Data quality queries for log completeness, timeliness and classification coverage."""

from pyspark.sql import DataFrame, SparkSession

from chattrail.analytics import ingestion, responses, rules
from chattrail.jobs.rebuild import quarantine_rejected
from chattrail.plans import quality
from chattrail.sources.archive import Archive
from chattrail.vocabulary import INTEGRATION, get_rule_ids
from chattrail.warehouse import Warehouse


def quality_report(spark: SparkSession, archive: str) -> DataFrame:
    """Return checked, failed and retained row counts for each layer's quality rules."""
    return quality.quality_report(Archive(spark, archive).lines())


def rejected_records(spark: SparkSession, archive: str) -> DataFrame:
    """Quarantine lines that produce no event and return them with the rejection reason."""
    return quarantine_rejected(
        Archive(spark, archive).lines(), Warehouse.scratch(spark)
    ).read()


def classify_custom_rules(spark: SparkSession, archive: str) -> DataFrame:
    """Label each record using the analyst-defined rules table."""
    source = Archive(spark, archive)
    return rules.label_by_rules(source.records(), source.table("custom_rules"))


def unclassified_templates(spark: SparkSession, archive: str) -> DataFrame:
    """Return the message templates that match no rule, with their frequencies."""
    return rules.unclassified_templates(Archive(spark, archive).records())


def response_field_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Profile the JSON fields and types in each integration's responses."""
    return responses.profile_response_fields(
        Archive(spark, archive).events(get_rule_ids(INTEGRATION))
    )


def ingestion_lag(spark: SparkSession, archive: str) -> DataFrame:
    """Return the ingestion lag per day and pod."""
    return ingestion.ingestion_lag(Archive(spark, archive).records())


def arrival_block_drift(spark: SparkSession, archive: str) -> DataFrame:
    """Count the events per day that are assigned the wrong block because lines arrived out of order."""
    return ingestion.block_drift(Archive(spark, archive).events())
