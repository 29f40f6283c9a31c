"""Test the text log and CSV export queries against the standard library's decoder and CSV reader."""

import csv
import io
import re
from decimal import Decimal, InvalidOperation

from chattrail import schemas
from chattrail.queries import text_logs
from tests import made_up
from tests.compare import SqlArchive, assert_same_rows, collect_rows, runs

TOOLTIP_COLUMNS = ["Request_Legible", "Response_Legible"]
MASTER_EXCLUDED_COLUMNS = {"Dia_Real", "Origen_Archivo"}
CATEGORY_RELATIONS = {
    "1_Navegacion": ("legacy_navigation", "nav"),
    "2_Integraciones": ("legacy_calls", "int"),
    "3_Mensajes": ("legacy_messages", "msg"),
    "4_Contexto": ("legacy_context", "ctx"),
    "5_Errores_Motor": ("legacy_engine_errors", "err"),
}


def decode_log_lines(archive):
    for file_name, content in collect_rows(
        archive.select("FROM text_log_files WHERE file_name LIKE '%.txt'")
    ):
        for line_no, line in enumerate(content.splitlines(), 1):
            yield file_name, line_no, line.decode(errors="replace")


def audit(path, text):
    """Validate an export file and return (folder, status, rows). Rows are empty unless the file is valid."""
    folder = path.rpartition("/")[0]
    if (
        not path.endswith(".csv")
        or folder not in CATEGORY_RELATIONS
        or folder == "3_Mensajes"
    ):
        return folder, "ignored", []
    reader = csv.DictReader(
        io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline=""),
        delimiter=";",
        restval="",
    )
    rows = list(reader)
    if not rows:
        return folder, "empty", []
    try:
        [Decimal(row.get("Duracion_ms") or 0) for row in rows]
    except InvalidOperation:
        return folder, "broken", []
    missing_columns = (
        set(schemas.EXPORT_HEADERS[folder])
        - MASTER_EXCLUDED_COLUMNS
        - set(reader.fieldnames)
    )
    malformed = (
        missing_columns or text.count('"') % 2 or any(None in row for row in rows)
    )
    return (folder, "broken", []) if malformed else (folder, "ok", rows)


def build_master_row(folder, row):
    templates = {
        "1_Navegacion": "{Detalle}|{Evento}|{Detalle}|{Level}|{Intervalo_30min}|{Contexto}||||||",
        "2_Integraciones": (
            "{Bloque}|{Integracion}|{whole_ms} ms|{Status}|{Intervalo_30min}|{Contexto}|"
            "{Request_Raw}|{Response_Raw}|{Request_Legible}|{Response_Legible}|{Motivo_Error}|{Tipo_Error}"
        ),
        "4_Contexto": "Sin Registro de Bloque|{Variable}|{Valor}|Info|{Intervalo_30min}|{Contexto}||||||",
        "5_Errores_Motor": (
            "Error de Sistema|{Error_Type}|{Detalle}|Error Crítico|{Intervalo_30min}|Fallo interno|"
            "||||{Detalle}|{Error_Type}"
        ),
    }
    fields = {name: "" if value is None else value for name, value in row.items()}
    fields["whole_ms"] = int(Decimal(fields.get("Duracion_ms") or 0))
    template = (
        "{Timestamp_Original_UTC}|{Fecha_Real}|{Fecha_Real}|{CaseId}|{UserId}|{MessageId}|"
        + templates[folder]
    )
    return (folder, *(part.format(**fields) for part in template.split("|")))


def audit_category_files(archive):
    return [
        (path, *audit(path, text))
        for path, text in collect_rows(archive.select("FROM category_files"))
    ]


def master_rows(archive):
    return [
        build_master_row(folder, row)
        for _, folder, _, rows in audit_category_files(archive)
        for row in rows
    ]


@runs(text_logs.read_text_files)
def test_read_text_files(archive, result):
    expected = [
        (*line, "\N{REPLACEMENT CHARACTER}" in line[2])
        for line in decode_log_lines(archive)
    ]
    assert_same_rows(result, expected)


@runs(text_logs.legacy_integrations)
def test_legacy_integrations_and_tooltips(spark, archive, result):
    assert_same_rows(
        result.drop_columns(TOOLTIP_COLUMNS), archive.relation("legacy_calls")
    )
    tooltips = text_logs.readable_payloads(spark, archive.path)
    assert_same_rows(
        tooltips, result.select(["Origen_Archivo", "line_no", *TOOLTIP_COLUMNS])
    )


@runs(text_logs.text_logs_to_categories)
def test_text_logs_to_categories(archive, result):
    expected = [
        (
            log_file,
            folder,
            re.sub(r"\.txt$", f"_{suffix}.csv", log_file),
            row_count,
            case_count,
        )
        for folder, (relation, suffix) in CATEGORY_RELATIONS.items()
        for log_file, row_count, case_count in collect_rows(
            archive.select(
                f"SELECT Origen_Archivo, count(*), count(DISTINCT CaseId) FROM {relation} GROUP BY 1",
                relation,
            )
        )
    ]
    assert_same_rows(result, expected)


@runs(text_logs.category_file_audit)
def test_category_file_audit(archive, result):
    expected = [
        (path, folder, status, len(rows))
        for path, folder, status, rows in audit_category_files(archive)
    ]
    assert_same_rows(result, expected)


@runs(text_logs.categories_to_master)
def test_categories_to_master(archive, result):
    assert_same_rows(result, master_rows(archive))


@runs(text_logs.text_files_to_master)
def test_text_files_to_master(spark, archive, result, tmp_path):
    decoded_archive = SqlArchive(
        made_up.write_archive(tmp_path, text_log_lines=decode_log_lines(archive))
    )
    tables = {
        folder: decoded_archive.relation(relation)
        for folder, (relation, _) in CATEGORY_RELATIONS.items()
    }
    tables["2_Integraciones"] = text_logs.legacy_integrations(
        spark, decoded_archive.path
    ).toArrow()
    del tables["3_Mensajes"]
    expected = [
        build_master_row(folder, row)
        for folder, table in tables.items()
        for row in table.to_pylist()
    ]
    assert_same_rows(result, expected)
