"""Read numbered lines from a directory of text files of any size.

Spark reads a large file as parallel input splits, so a task cannot tell how many lines precede its split.
Lines first get *provisional* numbers, which only preserve their order within a file. Callers that need actual
line numbers then derive them by counting the lines per split and offsetting by the total of the earlier splits.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType

from chattrail.folders import Folder
from chattrail.functions.paths import relative_path
from chattrail.workspace import stored

# A provisional line number packs the split's rank in its file above this many low bits for the task's row index.
_ROW_BITS = 33
_MAX_RANK = 2 ** (63 - _ROW_BITS) - 1


def _file_name(spark: SparkSession, input_dir: str) -> Column:
    return relative_path(
        col("_metadata.file_path"), Folder(spark, input_dir).uri
    ).alias("file_name")


def list_files(spark: SparkSession, input_dir: str, name_filter: str) -> DataFrame:
    """Recursively list the relative ``file_name`` of each matching file without opening it."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=name_filter, recursiveFileLookup=True
    )
    return reader.load(input_dir).select(_file_name(spark, input_dir))


def scan_lines(
    reader: DataFrameReader | DataStreamReader,
    input_dir: str,
    *metadata_cols: Column,
    wanted: Column | bool = True,
) -> DataFrame:
    """Read ``file_name`` (relative to ``input_dir``), provisional ``line_no``, ``line_text`` and ``metadata_cols``.

    Only files whose name satisfies the ``wanted`` predicate are opened. Invalid UTF-8 is replaced with U+FFFD.
    Line numbers depend on how the files are split, so materialize or cache the result before reusing it.
    In a stream, they only identify the split until ``number_lines_within_splits`` is applied.
    """
    raw_lines = reader.text(input_dir)
    # All splits of a file except the last have the same length, so the rank increases with each split.
    split_rank = expr(
        "_metadata.file_block_start div greatest(_metadata.file_block_length, 1)"
    )
    lines = raw_lines.select(
        _file_name(raw_lines.sparkSession, input_dir),
        shiftleft(least(split_rank, lit(_MAX_RANK)), _ROW_BITS).alias("line_no"),
        make_valid_utf8("value").alias("line_text"),
        *metadata_cols,
    ).where(lit(wanted))
    return lines if lines.isStreaming else number_lines_within_splits(lines)


@arrow_udf(LongType())
def _generate_row_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    offset = 0
    for batch in batches:
        yield pa.array(np.arange(offset, offset := offset + len(batch)))


def number_lines_within_splits(lines: DataFrame) -> DataFrame:
    """Add the row index to the provisional line numbers. The lines must not have been filtered or shuffled.

    Streams do not support ``monotonically_increasing_id``, so they fall back to a Python UDF. Where possible,
    call this on the micro-batch instead.
    """
    row_index = (
        _generate_row_indices.asNondeterministic()("line_no")
        if lines.isStreaming
        else monotonically_increasing_id()
    )
    return lines.withColumn("line_no", col("line_no") + row_index % 2**_ROW_BITS + 1)


def with_file_line_numbers(
    lines: DataFrame,
    file_col: str,
    prepare_offsets: Callable[[DataFrame], DataFrame] = stored,
) -> DataFrame:
    """Number each file's lines from 1. The input must be materialized or cached, with no lines filtered out.

    The offsets, one row per split, pass through ``prepare_offsets`` before being joined back. A micro-batch
    has a bounded number of files, so it can use ``broadcast`` here.
    """
    join_keys = [file_col, "_split"]
    lines_with_split = lines.withColumn("_split", shiftright("line_no", _ROW_BITS))
    cumulative_count = F.sum(count("*")).over(
        Window.partitionBy(file_col).orderBy("_split")
    )
    offsets = lines_with_split.groupBy(*join_keys).agg(
        (cumulative_count - F.max("line_no")).alias("_shift")
    )
    renumbered = lines_with_split.join(
        prepare_offsets(offsets), join_keys, "left"
    ).withColumn("line_no", col("line_no") + col("_shift"))
    return renumbered.select(*lines.columns)


def number_lines_in_single_partition(lines: DataFrame, file_col: str) -> DataFrame:
    """Return the same rows as ``with_file_line_numbers`` without a shuffle. Use only for small inputs."""
    line_number = expr(
        f"bigint(row_number() OVER (PARTITION BY {file_col} ORDER BY line_no))"
    )
    return lines.coalesce(1).withColumn("line_no", line_number)
