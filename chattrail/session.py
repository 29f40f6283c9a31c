"""Spark session settings that the jobs rely on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_JOB_OPTIONS = {
    # A response with duplicate keys is still valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # One case or file can skew a join, so split skewed partitions even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Log text compresses so well that one megabyte of shuffle data is enough work for several cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}

_STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch needs more generated classes than Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Omit ``master`` under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("chattrail")
    builder = builder.config(map={**_STARTUP_OPTIONS, **(options or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    configure(spark)
    return spark


def get_missing_options(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def configure(spark: SparkSession) -> None:
    """Apply the default job options to a session without overriding explicit settings."""
    for key, value in get_missing_options(spark, _JOB_OPTIONS).items():
        spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Set options for the duration of a ``with`` block, then restore their previous values."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
