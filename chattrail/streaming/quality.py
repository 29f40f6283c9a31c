"""Streaming job that applies every layer's data quality rules and logs the results."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, isnotnull, when

from chattrail import schemas
from chattrail.plans.quality import (
    HAS_CASE,
    HAS_EVENT_TYPE,
    prepare_quality_inputs,
    compute_rule_counts,
)
from chattrail.sinks.tables import Receipt
from chattrail.sources.deliveries import delivery_day
from chattrail.streaming.job import StreamJob, build_foreach_batch_stream, claim
from chattrail.warehouse import Warehouse
from chattrail.workspace import cached

_RULE_COLUMNS = ("layer", "rule_name", "action")
_COUNT_COLUMNS = ("rows_checked", "rows_failed", "rows_kept")


def _repartition_for_parallelism(batch_df: DataFrame) -> DataFrame:
    """Repartition a batch with few input splits. Most may be empty, since Parquet row groups are not splittable."""
    parallelism = batch_df.sparkSession.sparkContext.defaultParallelism
    return (
        batch_df.repartition(parallelism, *schemas.LINE_KEY)
        if batch_df.rdd.getNumPartitions() <= 2 * parallelism
        else batch_df
    )


def _parse_validation_fields(lines: DataFrame) -> DataFrame:
    """Parse each line's fields. The message text is discarded because the rules only check whether it is null."""
    message_placeholder = when(isnotnull("message"), "").alias("message")
    return prepare_quality_inputs(lines).select(
        *schemas.PARSED.names, "CaseId", message_placeholder, "delivery_day"
    )


def quality_counts(lines: DataFrame, warehouse: Warehouse, progress: str) -> StreamJob:
    """Append lines that pass all drop rules to ``checked_events``, and each batch's counts to ``quality_log``.

    The result contains each rule's counts per delivery day and its running total of failures. It can be read
    while the stream is running.
    """
    lines = lines.select(*schemas.LINE_KEY, "message", delivery_day())
    lines = lines.withColumn("ingestion_timestamp", current_timestamp())
    parsed_df = _parse_validation_fields(lines)
    events_table = warehouse.table(
        "checked_events", parsed_df.drop("CaseId", "message").schema, "delivery_day"
    )
    events_table = replace(events_table, regroup=False)
    log_table = warehouse.table(
        "quality_log",
        compute_rule_counts(parsed_df, "delivery_day").schema,
        "delivery_day",
    )
    claim(log_table, progress)

    def validate_batch(batch_df: DataFrame, receipt: Receipt) -> None:
        with cached(
            _parse_validation_fields(_repartition_for_parallelism(batch_df))
        ) as parsed_batch_df:
            log_table.append_once(
                compute_rule_counts(parsed_batch_df, "delivery_day"),
                receipt.part("counts"),
            )
            events_table.append_once(
                parsed_batch_df.where(HAS_CASE.holds & HAS_EVENT_TYPE.holds),
                receipt.part("events"),
            )

    def read_daily_counts() -> DataFrame:
        totals = (
            log_table.read()
            .groupBy("delivery_day", *_RULE_COLUMNS)
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )
        cumulative_window = Window.partitionBy(*_RULE_COLUMNS).orderBy("delivery_day")
        return totals.withColumn(
            "failed_so_far", F.sum("rows_failed").over(cumulative_window)
        )

    return build_foreach_batch_stream(
        lines, validate_batch, read_daily_counts, progress, cache=False
    )
