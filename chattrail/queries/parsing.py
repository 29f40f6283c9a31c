"""Queries that expose each parsing step separately, with one row per log line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chattrail.functions.times import utc_text
from chattrail.plans import blocks, records
from chattrail.plans.events import is_failed_call
from chattrail.schemas import LINE_KEY
from chattrail.sources.archive import Archive
from chattrail.vocabulary import (
    CONTEXT,
    ENGINE_ERROR,
    INTEGRATION,
    NAVIGATION,
    VARIABLE,
    get_rule_ids,
)


def parse_records(spark: SparkSession, archive: str) -> DataFrame:
    """Parse the IDs, log level, text and timestamp of every line that belongs to a case."""
    return records.parse_records(Archive(spark, archive).lines()).select(
        *LINE_KEY, *records.RECORD_FIELDS
    )


def local_times(spark: SparkSession, archive: str) -> DataFrame:
    """Return each record's UTC timestamp, local time, local date and half-hour interval."""
    records_df = Archive(spark, archive).records()
    return records_df.select(
        *LINE_KEY,
        "ts_utc",
        "fecha_real",
        "dia_real",
        "intervalo_30min",
        utc_text(col("ts_utc")).alias("ts_text")
    )


def classify_events(spark: SparkSession, archive: str) -> DataFrame:
    """Return the first matching rule and the event type for each record."""
    return (
        Archive(spark, archive)
        .events()
        .select(*LINE_KEY, "case_id", "rule_no", "event_type")
    )


def navigation_events(spark: SparkSession, archive: str) -> DataFrame:
    """Return each navigation event's label and its block or fixed description."""
    return (
        Archive(spark, archive)
        .events(get_rule_ids(NAVIGATION))
        .select(*LINE_KEY, "case_id", "nav_evento", "nav_bloque")
    )


def integration_calls(spark: SparkSession, archive: str) -> DataFrame:
    """Return the integration name, request, response and duration of each call."""
    calls = Archive(spark, archive).events(get_rule_ids(INTEGRATION))
    return calls.select(
        *LINE_KEY,
        "case_id",
        "int_nombre",
        "int_request_raw",
        "int_response_raw",
        "int_duracion_ms"
    )


def integration_verdicts(spark: SparkSession, archive: str) -> DataFrame:
    """Return each call's status and the check that determined it."""
    calls = Archive(spark, archive).events(get_rule_ids(INTEGRATION))
    return calls.select(
        *LINE_KEY, "int_nombre", "check_no", "int_status", "int_tipo_error"
    )


def failed_calls(spark: SparkSession, archive: str) -> DataFrame:
    """Return failed calls with a human-readable error reason."""
    failed_df = (
        Archive(spark, archive)
        .events(get_rule_ids(INTEGRATION))
        .where(is_failed_call())
    )
    return failed_df.select(
        *LINE_KEY, "case_id", "int_nombre", "int_tipo_error", "int_motivo_error"
    )


def variable_events(spark: SparkSession, archive: str) -> DataFrame:
    """Return variable assignments, flagged as dialogue, business context or neither."""
    variables = Archive(spark, archive).events(get_rule_ids(VARIABLE))
    return variables.select(
        *LINE_KEY,
        "case_id",
        "var_nombre",
        "var_valor",
        "var_emisor",
        "var_es_mensaje",
        "var_es_contexto"
    )


def segment_events(spark: SparkSession, archive: str) -> DataFrame:
    """Return the customer segment events logged by the bot."""
    return (
        Archive(spark, archive)
        .events(get_rule_ids(CONTEXT))
        .select(*LINE_KEY, "case_id", "ctx_variable", "ctx_valor")
    )


def engine_errors(spark: SparkSession, archive: str) -> DataFrame:
    """Return bot engine errors with their type and detail."""
    return (
        Archive(spark, archive)
        .events(get_rule_ids(ENGINE_ERROR))
        .select(*LINE_KEY, "case_id", "err_type", "err_detalle")
    )


def active_block(spark: SparkSession, archive: str) -> DataFrame:
    """Return every event with the active block and last named block forward-filled within its case."""
    timeline = blocks.build_case_timeline(
        Archive(spark, archive).events(), "event_type", "rule_no", "nav_bloque"
    )
    filled_df = blocks.forward_fill_blocks(
        timeline,
        active_block=blocks.get_target_block(),
        named_block=blocks.get_named_block(),
    )
    return filled_df.select(
        *LINE_KEY, "case_id", "ts_utc", "event_type", "active_block", "named_block"
    )
