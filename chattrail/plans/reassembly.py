"""Reassemble JSON records split across multiple text-log lines by console line wrapping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from chattrail.functions.json_values import is_json
from chattrail.functions.logic import with_costly
from chattrail.functions.text import strip
from chattrail.operators.ordered import Ordering, following, previous
from chattrail.session import configure
from chattrail.workspace import stored

LINE_ORDER = Ordering(("file_name",), ("line_no",))


def concat_lines(text_column: str, separator: str) -> Column:
    """Return an aggregate expression that concatenates a record's lines in ``line_no`` order."""
    return array_join(
        sort_array(collect_list(struct("line_no", text_column)))[text_column], separator
    )


def _is_braced(text: Column) -> Column:
    return text.startswith("{") & text.endswith("}")


def reassemble_records(lines: DataFrame) -> DataFrame:
    """Reassemble ``file_name``, ``line_no``, ``line_text`` rows into one row per valid JSON object.

    A record spans from a line that starts with ``{`` to the next that ends with ``}``, unless another
    record starts first. Most records are single-line, and their text is never shuffled. Orphan lines and
    unterminated records are filtered out before grouping, so each group holds at most one record.
    ``lines`` is scanned twice: to materialize boundary flags and fragments, and for the single-line records.
    """
    configure(lines.sparkSession)
    line = col("line_text")
    text = col("record_text")
    stripped = when(_is_braced(line), line).otherwise(strip(line))
    non_empty_lines = with_costly(lines, record_text=stripped).where(text != "")
    is_single_line = _is_braced(text)
    single_line_records = non_empty_lines.where(is_single_line).select(
        "file_name", "line_no", lit(1).cast("bigint").alias("line_count"), text
    )
    flagged_lines = non_empty_lines.select(
        "file_name",
        "line_no",
        text.startswith("{").alias("opens"),
        text.endswith("}").alias("closes"),
        when(~is_single_line, text).alias("piece"),
    )
    return single_line_records.unionByName(
        _reassemble_multiline_records(stored(flagged_lines))
    ).where(is_json(text))


def _reassemble_multiline_records(flagged_lines: DataFrame) -> DataFrame:
    """Concatenate fragments whose previous boundary opens a record and whose next boundary closes it."""
    opens = col("opens")
    closes = col("closes")
    prev_boundary = col("before")
    with_boundaries = LINE_ORDER.scan(
        LINE_ORDER.sliced_by_range(flagged_lines),
        before=previous(when(opens | closes, struct("line_no", "closes"))),
        closed_later=following(when(opens | closes, ~opens)),
    )
    first_line = when(opens, col("line_no")).when(
        ~prev_boundary["closes"], prev_boundary["line_no"]
    )
    fragments = with_boundaries.where(
        col("piece").isNotNull()
        & first_line.isNotNull()
        & (closes | col("closed_later"))
    )
    return (
        fragments.groupBy("file_name", first_line.alias("first_line"))
        .agg(
            count("*").alias("line_count"),
            concat_lines("piece", " ").alias("record_text"),
        )
        .withColumnRenamed("first_line", "line_no")
    )
