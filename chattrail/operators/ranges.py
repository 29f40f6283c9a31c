"""Explode ranges into rows so that range lookups become equi-joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

_CHUNK_SIZE = 10_000


def explode_range(
    df: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Repeat each row for every integer from ``start_col`` to ``end_col`` inclusive, stored in ``output_col``.

    Long ranges are split into chunks and repartitioned before they are exploded. An empty or null range
    produces no rows.
    """
    chunks = df.where(col(start_col) <= col(end_col)).withColumn(
        "_from", explode(sequence(start_col, end_col, lit(_CHUNK_SIZE)))
    )
    chunk_values = sequence("_from", least(col("_from") + (_CHUNK_SIZE - 1), end_col))
    return (
        chunks.repartition(*chunks.columns)
        .withColumn(output_col, explode(chunk_values))
        .drop("_from", start_col, end_col)
    )
