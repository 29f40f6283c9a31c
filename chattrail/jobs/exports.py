"""Legacy batch pipeline: export text logs to per-category CSVs, then merge those into one master CSV."""

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    countDistinct,
    explode,
    lit,
    regexp_replace,
    substring_index,
)

from chattrail import schemas
from chattrail.folders import RETIRED_DIR, Folder
from chattrail.functions.logic import map_lookup
from chattrail.functions.paths import escape_path
from chattrail.plans import legacy
from chattrail.plans.master import BROKEN, CategoryExports, is_master_input
from chattrail.plans.reassembly import reassemble_records
from chattrail.sinks import csv
from chattrail.sources.category_csv import EXPORT_FILE_GLOB, scan_export_lines
from chattrail.sources.lines import list_files
from chattrail.sources.text_logs import scan_text_logs
from chattrail.vocabulary import EXPORT_SUFFIXES, INTEGRATION_CATEGORY
from chattrail.warehouse import Warehouse
from chattrail.workspace import stored

_MAX_WARNINGS = 100
_log = logging.getLogger(__name__)


def _export_name(log_name_col: str) -> Column:
    stem = regexp_replace(log_name_col, r"(?<=.)\.[^.]*\z", "")
    return concat(
        stem, lit("_"), map_lookup(col("category"), EXPORT_SUFFIXES), lit(".csv")
    ).alias("export_name")


def _export_path(log_name_col: str) -> Column:
    return concat_ws("/", "category", _export_name(log_name_col)).alias("path")


def _build_export_rows(records: DataFrame) -> DataFrame:
    """Return each exported record's ``path`` and CSV ``text``. Only integration calls need multiple projections."""

    def format_row(category: str, overrides: dict[str, Column]) -> Column:
        return csv.format_quoted_row(
            overrides.get(name, col(name)) for name in schemas.EXPORT_HEADERS[category]
        )

    def select_output(df: DataFrame, csv_row: Column) -> DataFrame:
        return df.select(
            _export_path("Origen_Archivo"), "line_no", csv_row.alias("text")
        )

    category = col("category")
    row_by_category = {
        name: format_row(name, overrides)
        for name, overrides in legacy.plain_cells().items()
    }
    calls = legacy.build_integrations(records).withColumn(
        "category", lit(INTEGRATION_CATEGORY)
    )
    non_call_rows = select_output(
        records.where(category.isin(*row_by_category)),
        map_lookup(category, row_by_category),
    )
    return non_call_rows.union(
        select_output(calls, format_row(INTEGRATION_CATEGORY, {}))
    )


def _retire_stale_exports(lines: DataFrame, exported: DataFrame, folder: str) -> None:
    """Archive previous exports of these logs for categories that no longer have rows."""
    log_categories = (
        lines.select("file_name")
        .distinct()
        .withColumn("category", explode(lit(list(EXPORT_SUFFIXES))))
    )
    unused_paths = log_categories.select(_export_path("file_name")).subtract(
        exported.select(_export_path("Origen_Archivo")).distinct()
    )
    stale_paths = unused_paths.intersect(
        list_files(lines.sparkSession, folder, EXPORT_FILE_GLOB)
    ).select(escape_path(col("path")))
    archive_dir = f"{RETIRED_DIR}/{uuid.uuid4().hex}"
    Folder(lines.sparkSession, folder).rename(
        (path, f"{archive_dir}/{path}.old") for (path,) in stale_paths.collect()
    )


def export_categories(lines: DataFrame, folder: str) -> DataFrame:
    """Write one ``<category>/<log>_<suffix>.csv``, regardless of size, per log file and non-empty category.

    A rerun overwrites only the exports of its input logs. Exports that would now be empty are moved to
    ``RETIRED_DIR``. Returns one row per export with its row and case counts.
    """
    is_rerun = Folder(lines.sparkSession, folder).has_data()
    records = stored(
        legacy.classify_records(reassemble_records(lines)).withColumn(
            "category", legacy.category()
        )
    )
    exported = records.where("category IS NOT NULL")
    headers = {
        category: csv.format_quoted_header(names)
        for category, names in schemas.EXPORT_HEADERS.items()
    }
    csv.write_named_files(
        _build_export_rows(records),
        map_lookup(substring_index("path", "/", 1), headers),
        folder,
    )
    if is_rerun:
        _retire_stale_exports(lines, exported, folder)
    return exported.groupBy("Origen_Archivo", "category").agg(
        _export_name("Origen_Archivo"),
        count("*").alias("row_count"),
        countDistinct("CaseId").alias("case_count"),
    )


def export_text_logs(
    spark: SparkSession, logs_folder: str, exports_folder: str
) -> DataFrame:
    """Run ``export_categories`` on every ``.txt`` file in a folder."""
    return export_categories(scan_text_logs(spark, logs_folder), exports_folder)


def read_exports(spark: SparkSession, folder: str) -> CategoryExports:
    """Parse and validate the exports that feed the master CSV; other exports are only listed.

    Logs a warning for the first ``_MAX_WARNINGS`` invalid files. The audit lists all of them.
    """
    lines = stored(scan_export_lines(spark, folder, is_master_input()))
    exports = CategoryExports.parse(lines, list_files(spark, folder, EXPORT_FILE_GLOB))
    for file in (
        exports.audit()
        .where(col("status") == BROKEN)
        .orderBy("file_path")
        .take(_MAX_WARNINGS)
    ):
        _log.warning("skipped %s: %s", file.file_path, file.fault)
    return exports


class MasterReport(NamedTuple):
    """Result of a master build: the row count, the rows as read back, and each export's validation status."""

    rows_written: int
    rows: DataFrame
    audit: DataFrame


def build_master(
    spark: SparkSession, exports_folder: str, output_folder: str
) -> MasterReport:
    """Overwrite ``<output_folder>/master`` with the rows of all valid exports except message exports.

    Regardless of size, the output is a folder of part files, each with a byte-order mark and a header. The
    validation status of each export is saved alongside it in the ``export_audit`` table.
    """
    exports = read_exports(spark, exports_folder)
    master_folder = f"{output_folder}/master"
    sorted_rows = exports.master_rows().sortWithinPartitions("file_name", "line_no")
    csv.overwrite_part_files(sorted_rows.select(*schemas.MASTER.names), master_folder)
    audit = exports.audit()
    Warehouse(spark, output_folder).table(
        "export_audit", audit.schema, "status"
    ).replace(audit)
    row_count = audit.agg(F.sum("row_count")).first()[0] or 0
    _log.info("wrote %d rows to %s", row_count, master_folder)
    return MasterReport(
        row_count, csv.read_part_files(spark, master_folder, schemas.MASTER), audit
    )


def text_logs_to_master(
    spark: SparkSession, logs_folder: str, output_folder: str
) -> MasterReport:
    """Export a folder of text logs to ``<output_folder>/categories`` and build the master CSV from those exports."""
    exports_folder = f"{output_folder}/categories"
    export_text_logs(spark, logs_folder, exports_folder)
    return build_master(spark, exports_folder, output_folder)
