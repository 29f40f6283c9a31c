"""Readers for the plain-text console logs that predate the log shipper."""

from pyspark.sql import DataFrame, SparkSession

from chattrail.sources.lines import scan_lines, with_file_line_numbers
from chattrail.workspace import stored

LOG_EXTENSION = ".txt"


def scan_text_logs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and materialize the ``.txt`` files with provisional line numbers. Lines may end in LF, CRLF or CR."""
    return stored(
        scan_lines(spark.read.option("pathGlobFilter", f"*{LOG_EXTENSION}"), input_dir)
    )


def read_text_logs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the lines of the ``.txt`` files, numbered from 1 within each file."""
    return with_file_line_numbers(scan_text_logs(spark, input_dir), "file_name")
