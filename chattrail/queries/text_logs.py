"""Queries for the legacy pipeline: plain-text logs, their five categories, CSV exports and the master table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chattrail.jobs import exports
from chattrail.plans import legacy, reassembly
from chattrail.plans.master import CategoryExports
from chattrail.sources.archive import Archive
from chattrail.sources.text_logs import read_text_logs
from chattrail.workspace import stored, new_scratch_path


def read_text_files(spark: SparkSession, archive: str) -> DataFrame:
    """Read the raw logs as numbered lines, flagging those where decoding replaced an invalid byte."""
    lines = read_text_logs(spark, Archive(spark, archive).restore_text_logs())
    return lines.withColumn(
        "has_replacement", col("line_text").contains("\N{REPLACEMENT CHARACTER}")
    )


def reassemble_records(spark: SparkSession, archive: str) -> DataFrame:
    """Return every JSON record in the text logs, reassembling multiline records."""
    return reassembly.reassemble_records(Archive(spark, archive).text_log_lines())


def legacy_records(spark: SparkSession, archive: str) -> DataFrame:
    """Parse and classify the text log records using the legacy rules."""
    return legacy.classify_records(reassemble_records(spark, archive))


def legacy_navigation(spark: SparkSession, archive: str) -> DataFrame:
    """Return the navigation events from the text logs."""
    return legacy.navigation(legacy_records(spark, archive))


def legacy_integrations(spark: SparkSession, archive: str) -> DataFrame:
    """Return the integration calls from the text logs, with blocks forward-filled in line order within each file."""
    return legacy.build_integrations(stored(legacy_records(spark, archive)))


def readable_payloads(spark: SparkSession, archive: str) -> DataFrame:
    """Format the request and response of each call in the text logs as single-line tooltips."""
    return legacy.extract_call_payloads(legacy_records(spark, archive)).select(
        "Origen_Archivo", "line_no", "Request_Legible", "Response_Legible"
    )


def legacy_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Return the bot and user messages from the text logs."""
    return legacy.messages(legacy_records(spark, archive))


def legacy_context(spark: SparkSession, archive: str) -> DataFrame:
    """Return the business variables and customer segments from the text logs."""
    return legacy.context(legacy_records(spark, archive))


def legacy_engine_errors(spark: SparkSession, archive: str) -> DataFrame:
    """Return the engine errors from the text logs."""
    return legacy.engine_errors(legacy_records(spark, archive))


def profile_differences(spark: SparkSession, archive: str) -> DataFrame:
    """Return the records whose results differ between the legacy and current rules."""
    return legacy.profile_differences(reassemble_records(spark, archive))


def text_logs_to_categories(spark: SparkSession, archive: str) -> DataFrame:
    """Export the text logs by category, and list the exports written."""
    return exports.export_categories(
        Archive(spark, archive).text_log_lines(), new_scratch_path(spark, "categories")
    )


def category_file_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Report whether each archived export is ignored, empty, malformed or included in the master table."""
    source = Archive(spark, archive)
    listing = source.table("category_files").selectExpr("file_path AS file_name")
    return CategoryExports.parse(source.export_lines(), listing).audit().drop("fault")


def categories_to_master(spark: SparkSession, archive: str) -> DataFrame:
    """Merge the archived exports into the master CSV, and read it back."""
    return exports.build_master(
        spark,
        Archive(spark, archive).restore_exports(),
        new_scratch_path(spark, "output"),
    ).rows


def text_files_to_master(spark: SparkSession, archive: str) -> DataFrame:
    """Export the raw logs by category, merge the exports into the master CSV, and read it back."""
    logs_path = Archive(spark, archive).restore_text_logs()
    return exports.text_logs_to_master(
        spark, logs_path, new_scratch_path(spark, "output")
    ).rows
