"""CSV output in the dialect that the dashboards expect: UTF-8 with a BOM, a header row and semicolon delimiters."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    collect_list,
    concat,
    lit,
    replace,
    shiftright,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from chattrail.folders import Folder
from chattrail.sinks.files import write_files
from chattrail.sources.category_csv import BYTE_ORDER_MARK

_DIALECT = {"sep": ";", "quote": '"', "escape": '"', "lineSep": "\n", "header": True}
_CHUNK_BITS = 10


def format_quoted_header(column_names: Sequence[str]) -> str:
    return BYTE_ORDER_MARK + ";".join(f'"{name}"' for name in column_names)


def format_quoted_row(columns: Iterable[Column]) -> Column:
    """Format the columns as one CSV row, quoting every field and writing nulls as empty strings."""
    fields = array(
        *(replace(column.cast("string"), lit('"'), lit('""')) for column in columns)
    )
    return concat(lit('"'), array_join(fields, '";"', null_replacement=""), lit('"'))


def write_named_files(df: DataFrame, header: Column, folder: str) -> None:
    """Write each row's ``text`` to its ``path``, ordered by ``line_no``, with CRLF line endings.

    Every file starts with ``header``, which may depend on the path. Rows are sorted and concatenated in parallel,
    in chunks of up to 1,024 lines, so the task that writes a file only has to copy bytes.
    """
    chunk_text = array_join(
        sort_array(collect_list(struct("line_no", "text")))["text"], "\r\n"
    )
    chunks = df.groupBy("path", shiftright("line_no", _CHUNK_BITS).alias("position"))
    write_files(
        chunks.agg(concat(chunk_text, lit("\r")).alias("text")),
        folder,
        concat(header, lit("\r\n")),
    )


def overwrite_part_files(df: DataFrame, folder: str) -> None:
    """Overwrite a folder of ``part-*.csv`` files with the string columns of ``df``.

    Each part file has a header. An empty DataFrame produces one header-only file.
    """
    if not Folder(df.sparkSession, folder).holds_only("part-"):
        raise ValueError(f"{folder} holds files that are not parts of this CSV")
    df_with_bom = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    writer = df_with_bom.write.options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **_DIALECT
    )
    writer.csv(folder, mode="overwrite", emptyValue="")


def read_part_files(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the files written by ``overwrite_part_files``, replacing nulls with empty strings."""
    return (
        spark.read.options(multiLine=True, **_DIALECT)
        .schema(schema)
        .csv(folder)
        .fillna("")
    )
