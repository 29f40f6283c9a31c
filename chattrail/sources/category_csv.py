"""Parse CSV exports so that truncated files and extra fields can be detected.

Spark's CSV reader hides these errors, expects the same header in every file, and cannot split files
with multiline fields. This module reads files as lines and uses a running quote count to identify
the lines that continue a field.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    rtrim,
    shiftright,
    substr,
    when,
)

from chattrail.operators.ordered import remaining_sum, running_sum
from chattrail.plans.reassembly import LINE_ORDER, concat_lines
from chattrail.sources.lines import scan_lines

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
EXPORT_FILE_GLOB = "*.csv"

_FIELD_PATTERN = r';((?:"[^"]*+"|[^;"]++)*+)'


def scan_export_lines(
    spark: SparkSession, input_dir: str, file_filter: Column
) -> DataFrame:
    """Recursively read the exports matching ``file_filter``, split on LF only, with provisional line numbers."""
    reader = spark.read.options(
        pathGlobFilter=EXPORT_FILE_GLOB, recursiveFileLookup=True, lineSep="\n"
    )
    return scan_lines(reader, input_dir, wanted=file_filter)


def parse_csv_records(lines: DataFrame) -> DataFrame:
    """Return the ``file_name``, first ``line_no`` and still-quoted ``fields`` of each non-blank record.

    From an unclosed quote onwards, each line is returned as a separate row with null ``fields``.
    """
    text = col("line_text")
    has_bom = (col("line_no") == 1) & text.startswith(BYTE_ORDER_MARK)
    text_without_bom = when(has_bom, substr(text, lit(2))).otherwise(text)
    # A line with an odd number of quotes either opens or closes a multiline field.
    quote_parity = (octet_length(text) - octet_length(replace(text, lit('"')))) % 2
    lines_with_counts = LINE_ORDER.scan(
        LINE_ORDER.sliced_by_range(
            lines.withColumns({"line_text": text_without_bom, "odd": quote_parity})
        ),
        odd_so_far=running_sum(col("odd")),
        odd_later=remaining_sum(col("odd")),
    )
    prior_odd_count = col("odd_so_far") - col("odd")
    ends_in_quotes = col("odd_so_far") % 2 == 1
    is_unclosed = ends_in_quotes & (col("odd_later") == 0)
    is_multiline = (ends_in_quotes | (prior_odd_count % 2 == 1)) & ~is_unclosed
    single_line_records = lines_with_counts.where(
        ~is_multiline & text.rlike(r"\S")
    ).select("file_name", "line_no", when(~is_unclosed, text).alias("record"))
    multiline_records = (
        lines_with_counts.where(is_multiline)
        .groupBy("file_name", shiftright(prior_odd_count, 1))
        .agg(
            F.min("line_no").alias("line_no"),
            concat_lines("line_text", "\n").alias("record"),
        )
        .select(*single_line_records.columns)
    )
    fields = regexp_extract_all(
        concat(lit(";"), rtrim("record", lit("\r"))), lit(_FIELD_PATTERN), 1
    )
    return single_line_records.union(multiline_records).select(
        "file_name", "line_no", fields.alias("fields")
    )


def unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
