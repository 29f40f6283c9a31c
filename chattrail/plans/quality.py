"""Data quality rules for each layer, and rejection reasons for lines that do not produce an event."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from chattrail.functions.json_values import JsonDocument
from chattrail.operators.expectations import DROP, WARN, Expectation, QualityLog
from chattrail.plans.events import with_details
from chattrail.plans.facts import is_fact
from chattrail.plans.records import with_record_fields, with_rule
from chattrail.session import configure
from chattrail.vocabulary import LOCAL_ZONE

BRONZE_RULES = (
    Expectation("bronze", "valid_message", "message IS NOT NULL", WARN),
    Expectation("bronze", "has_source_file", "source_file IS NOT NULL", WARN),
)
HAS_CASE = Expectation("silver", "has_case_id", "case_id IS NOT NULL", DROP)
HAS_EVENT_TYPE = Expectation("silver", "has_event_type", "event_type IS NOT NULL", DROP)
FACT_HAS_CASE = Expectation("gold", "has_case_id", "CaseId IS NOT NULL", WARN)


def checked_events(
    lines: DataFrame, monitor: QualityLog, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the same rows as ``parse_events``, counting dropped lines in ``monitor``."""
    records = monitor.expect(with_record_fields(lines), HAS_CASE)
    return with_details(monitor.expect(with_rule(records), HAS_EVENT_TYPE), zone)


def prepare_quality_inputs(lines: DataFrame) -> DataFrame:
    """Add the columns required by every layer's quality rules, without dropping any lines."""
    return with_details(with_rule(with_record_fields(lines))).withColumn(
        "CaseId", col("case_id")
    )


def quality_report(lines: DataFrame) -> DataFrame:
    """Count the rows checked, failed and kept for each rule in every layer, in a single read-only pass."""
    return compute_rule_counts(prepare_quality_inputs(lines))


def compute_rule_counts(quality_inputs: DataFrame, *group_keys: str) -> DataFrame:
    """Compute per-rule row counts from the output of ``prepare_quality_inputs``, grouped by ``group_keys``."""
    preconditions = {rule: lit(True) for rule in (*BRONZE_RULES, HAS_CASE)}
    preconditions[HAS_EVENT_TYPE] = HAS_CASE.holds
    preconditions[FACT_HAS_CASE] = HAS_CASE.holds & HAS_EVENT_TYPE.holds & is_fact()
    rule_metrics = []
    for rule, precondition in preconditions.items():
        checked = count_if(precondition)
        failed = count_if(precondition & ~rule.holds)
        rule_metrics.append(
            struct(
                lit(rule.layer).alias("layer"),
                lit(rule.name).alias("rule_name"),
                lit(rule.action).alias("action"),
                checked.alias("rows_checked"),
                failed.alias("rows_failed"),
                (checked - failed if rule.action == DROP else checked).alias(
                    "rows_kept"
                ),
            )
        )
    return (
        quality_inputs.groupBy(*group_keys)
        .agg(array(*rule_metrics).alias("entries"))
        .select(*group_keys, inline("entries"))
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that do not produce an event, each with the first applicable rejection reason."""
    configure(lines.sparkSession)
    message = col("message")
    missing_case_id = ~HAS_CASE.holds
    reason = (
        when(message.isNull(), "no_message")
        .when(
            missing_case_id
            & ~JsonDocument(message, JsonDocument.parse(message)).is_object(),
            "bad_json",
        )
        .when(missing_case_id, "no_case")
        .when(col("msg_text").isNull(), "no_text")
        .otherwise("unclassified")
    )
    rejected = with_rule(with_record_fields(lines)).where(
        missing_case_id | ~HAS_EVENT_TYPE.holds
    )
    return rejected.select(
        "source_file", "line_no", reason.alias("reason"), "case_id", "message"
    )
