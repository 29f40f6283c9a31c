"""Parse log lines into classified, timestamped records.

Each step adds columns to a batch or streaming DataFrame with a ``message`` column, without a shuffle.
Columns that the caller does not select are pruned and never computed.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from chattrail.functions import classify, times
from chattrail.functions.json_values import is_valid_object, parse_json_fields
from chattrail.functions.logic import with_costly
from chattrail.vocabulary import LOCAL_ZONE, RULES, Rule

_RECORD_SCHEMA = "time string, level string, msg string, payload struct<caseId: string, userId: string, messageId: string>"
RECORD_FIELDS = {
    "case_id": "payload.caseId",
    "user_id": "payload.userId",
    "message_id": "payload.messageId",
    "log_level": "level",
    "msg_text": "msg",
    "time_text": "time",
}


@cache
def _record_fields() -> dict[str, Column]:
    is_valid = is_valid_object(col("_record"))
    return {
        name: when(is_valid, col(f"_record.{path}"))
        for name, path in RECORD_FIELDS.items()
    }


def with_record_fields(lines: DataFrame) -> DataFrame:
    """Add the ``RECORD_FIELDS`` from each line's JSON as string columns; all are null for a malformed line."""
    parsed = with_costly(
        lines, _record=parse_json_fields(col("message"), _RECORD_SCHEMA)
    )
    return parsed.withColumns(_record_fields()).drop("_record")


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse the ``RECORD_FIELDS`` and drop lines without a case ID."""
    return with_record_fields(lines).where("case_id IS NOT NULL")


@cache
def _rule_columns(rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    return classify.first_matching_rule(col("msg_text"), rules), classify.event_type(
        col("rule_no"), rules
    )


def with_rule(records: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``rule_no`` and ``event_type`` from the first rule matching ``msg_text``; both are null if none matches."""
    rule_id, event_type = _rule_columns(rules)
    return with_costly(records, rule_no=rule_id).withColumn("event_type", event_type)


@cache
def _time_columns(zone: str) -> tuple[Column, dict[str, Column]]:
    timestamp = col("ts_utc")
    return times.parse_timestamp(col("time_text")), {
        "fecha_real": times.format_local_timestamp(timestamp, zone),
        "dia_real": times.local_day(timestamp, zone),
        "intervalo_30min": times.half_hour_label(timestamp, zone),
    }


def with_time_columns(records: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add ``ts_utc`` and its local time, day and half-hour interval; null if the timestamp cannot be parsed."""
    timestamp, local_columns = _time_columns(zone)
    return with_costly(records, ts_utc=timestamp).withColumns(local_columns)
