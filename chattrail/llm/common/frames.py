"""Helpers for literal DataFrames, sampling and materialization, using only built-in Spark functions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit, xxhash64
from pyspark.sql.types import ArrayType, StructType

# Parquet options for rows that hold long arrays. Readers decode up to a whole row group at a time.
WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
}


def nested_literal(value: object, data_type: ArrayType | str) -> Column:
    """Build a literal column from nested lists and dictionaries."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame that, unlike one from ``createDataFrame``, can be read without starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        inline(nested_literal(records, ArrayType(schema)))
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by content hash, so the result does not depend on partitioning."""
    return df.orderBy(xxhash64(*df.columns)).limit(max_rows)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
