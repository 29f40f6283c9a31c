"""Validate category CSV exports and map their rows to the master table schema."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    get,
    isnull,
    lit,
    min_by,
    regexp_extract,
    transform,
    when,
)

from chattrail import schemas
from chattrail import vocabulary as words
from chattrail.functions.logic import map_lookup
from chattrail.functions.text import is_number, truncate_to_integer
from chattrail.operators.groups import join_groups
from chattrail.plans.facts import format_duration
from chattrail.sources.category_csv import parse_csv_records, unquote
from chattrail.workspace import stored

IGNORED = "ignored"
EMPTY = "empty"
BROKEN = "broken"
SOUND = "ok"

_DURATION_COLUMN = "Duracion_ms"

# Master columns mapped to their source export columns, per category. Messages are excluded.
_SHARED_COLUMN_MAP = {
    "Timestamp": "Timestamp_Original_UTC",
    "Fecha_Para_Relacion": "Fecha_Real",
    "Fecha_Visual": "Fecha_Real",
    "CaseId": "CaseId",
    "UserId": "UserId",
    "MessageId": "MessageId",
    "Intervalo": "Intervalo_30min",
}
_COLUMN_MAP_BY_CATEGORY = {
    words.NAVIGATION_CATEGORY: _SHARED_COLUMN_MAP
    | {
        "Bloque": "Detalle",
        "Concepto": "Evento",
        "Valor_Detalle": "Detalle",
        "Estado": "Level",
        "Contexto": "Contexto",
    },
    words.INTEGRATION_CATEGORY: _SHARED_COLUMN_MAP
    | {
        "Bloque": "Bloque",
        "Concepto": "Integracion",
        "Valor_Detalle": _DURATION_COLUMN,
        "Estado": "Status",
        "Contexto": "Contexto",
        "Request": "Request_Raw",
        "Response": "Response_Raw",
        "Request_Tooltip": "Request_Legible",
        "Response_Tooltip": "Response_Legible",
        "Motivo_Error": "Motivo_Error",
        "Tipo_Error": "Tipo_Error",
    },
    words.CONTEXT_CATEGORY: _SHARED_COLUMN_MAP
    | {"Concepto": "Variable", "Valor_Detalle": "Valor", "Contexto": "Contexto"},
    words.ERROR_CATEGORY: _SHARED_COLUMN_MAP
    | {
        "Concepto": "Error_Type",
        "Valor_Detalle": "Detalle",
        "Motivo_Error": "Detalle",
        "Tipo_Error": "Error_Type",
    },
}
# Master columns with a constant value within a category.
_CONSTANTS_BY_CATEGORY = {
    words.CONTEXT_CATEGORY: {"Bloque": words.NO_BLOCK, "Estado": words.INFO_STATE},
    words.ERROR_CATEGORY: {
        "Bloque": words.SYSTEM_BLOCK,
        "Estado": words.CRITICAL_STATE,
        "Contexto": words.INTERNAL_FAILURE,
    },
}
_DATA_COLUMNS = schemas.MASTER.names[1:]


def _folder() -> Column:
    return regexp_extract("file_name", r"(?s)\A(.*)/", 1)


def is_master_input() -> Column:
    """Check whether ``file_name`` is a CSV in a category that feeds the master table, without validating it."""
    return col("file_name").endswith(".csv") & _folder().isin(*_COLUMN_MAP_BY_CATEGORY)


def _get_field(position: Column) -> Column:
    """Return the unquoted field at a 1-based position, or null if the position is 0 or out of range."""
    return unquote(get("fields", position.cast("int") - 1))


def _resolve_header_positions(records: DataFrame) -> DataFrame:
    """Find each master column's source position in each file's header: 0 if missing, null if not required."""
    headers = records.groupBy("file_name").agg(
        F.min("line_no").alias("header_line"),
        min_by("fields", "line_no").alias("header"),
    )
    source_columns = map_lookup(
        _folder(),
        {
            category: lit([column_map.get(column) for column in _DATA_COLUMNS])
            for category, column_map in _COLUMN_MAP_BY_CATEGORY.items()
        },
    )
    return headers.withColumn("header", transform("header", unquote)).select(
        "file_name",
        "header_line",
        array_size("header").alias("width"),
        array_position("header", _DURATION_COLUMN).alias("duration_at"),
        transform(source_columns, lambda name: array_position("header", name)).alias(
            "cells_at"
        ),
    )


def _build_master_column(name: str) -> Column:
    """Build a master column from the row's ``folder`` and the source values in ``cells``."""
    source_value = coalesce(col("cells")[_DATA_COLUMNS.index(name)], lit(""))
    overrides = {
        category: constants[name]
        for category, constants in _CONSTANTS_BY_CATEGORY.items()
        if name in constants
    }
    if _COLUMN_MAP_BY_CATEGORY[words.INTEGRATION_CATEGORY][name] == _DURATION_COLUMN:
        overrides[words.INTEGRATION_CATEGORY] = format_duration(
            truncate_to_integer(source_value)
        )
    return (
        map_lookup(col("folder"), overrides).otherwise(source_value)
        if overrides
        else source_value
    ).alias(name)


@dataclass(frozen=True)
class CategoryExports:
    """Parsed and validated exports. Any validation error excludes the entire file."""

    _records: DataFrame
    _files: DataFrame

    @classmethod
    def parse(cls, lines: DataFrame, listing: DataFrame) -> "CategoryExports":
        """Parse and validate the ``file_name``, ``line_no``, ``line_text`` rows of export files.

        The audit covers every ``file_name`` in ``listing``, whether or not its lines were read.
        """
        records = stored(parse_csv_records(lines.where(is_master_input())))
        duration = _get_field(col("duration_at"))
        validation_error = (
            when(col("fields").isNull(), "a quote is never closed")
            .when(array_contains("cells_at", 0), "the header lacks a column")
            .when(
                array_size("fields") > col("width"),
                "a row has more fields than the header",
            )
            .when((duration != "") & ~is_number(duration), "a duration is no number")
        )
        validation_results = (
            join_groups(records, _resolve_header_positions(records), ["file_name"])
            .where("line_no > header_line")
            .groupBy("file_name", "header_line", "cells_at")
            .agg(count("*").alias("rows"), F.min(validation_error).alias("fault"))
        )
        status = (
            when(~is_master_input(), IGNORED)
            .when(isnull("rows"), EMPTY)
            .when(isnull("fault"), SOUND)
            .otherwise(BROKEN)
        )
        files = (
            listing.select("file_name")
            .distinct()
            .join(validation_results, "file_name", "left")
        )
        return cls(
            records, stored(files.withColumns({"folder": _folder(), "status": status}))
        )

    def audit(self) -> DataFrame:
        """Return each file's ``status``, validation error (``fault``) and number of accepted rows."""
        accepted_count = when(col("status") == SOUND, col("rows")).otherwise(0)
        return self._files.select(
            col("file_name").alias("file_path"),
            "folder",
            "status",
            accepted_count.alias("row_count"),
            "fault",
        )

    def master_rows(self) -> DataFrame:
        """Map valid files' data rows to master rows with source file and line; missing values become empty strings."""
        valid_files = self._files.where(col("status") == SOUND).select(
            "file_name", "folder", "header_line", "cells_at"
        )
        return (
            self._records.join(valid_files, "file_name")
            .where("line_no > header_line")
            .withColumn("cells", transform("cells_at", _get_field))
            .select(
                col("folder").alias("TABLA"),
                *map(_build_master_column, _DATA_COLUMNS),
                "file_name",
                "line_no"
            )
        )
