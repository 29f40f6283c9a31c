"""Test log generators. All conversations, IDs and responses are synthetic, and some are deliberately malformed."""

import csv
import io
import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chattrail.schemas import EXPORT_HEADERS
from chattrail.sources.archive import TABLE_SCHEMAS

START = datetime(2025, 3, 11, 4, tzinfo=UTC)
HOUR, DAY = 3600, 86400

OPENING = "Inicio logueo de nuevo caso"
CLOSING = "Terminó el procesamiento del flujo"
FALLBACK = "No se encontro ninguna opcion del menu que coincida"
RULE_ERROR = "La regla 4 produjo un error: SyntaxError"
DEAD_END = (
    "No se continuara la ejecucion del caso porque no hay una transicion definida"
)


def step(block: str) -> str:
    return f"Bloque actual: {block}"


def jump_message(block: str) -> str:
    return f"Se continuará la ejecución en el bloque {block}"


def call_message(
    response: str = "{}", name: str = "Saldo", request: str = "{}", total: int = 5
) -> str:
    timings = f'{{"total":{total}}}'
    return f"Se invocó a la integración {name} con datos {request} y respondió {response} en tiempos {timings}"


def service_message(
    response: str, name: str = "Clima", request: str = '{"q":1}'
) -> str:
    return f"El servicio => {name} Para los datos => {request} Devuelve => {response}"


def assign(name: str, value: str) -> str:
    return f"Se estableció el valor de la variable {name} al valor obtenido de la expresión {value}"


def typed_input_message(text: str) -> str:
    return f"Se estableció textoLimpio desde la expresión {text}"


def button_press_message(value: str) -> str:
    return f"hay que establecer el valor {value} a la variable opcionSeleccionada"


def segment(name: str) -> str:
    return f"Segmentación de la cuenta => {name}"


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def message(
    text: object,
    seconds: float | None = 0,
    case: object = "c1",
    level: object = "info",
    **ids: object,
) -> str:
    """Return one JSON bot log line, timestamped ``seconds`` after ``START``."""
    timestamp = (
        None if seconds is None else at(seconds).isoformat().replace("+00:00", "Z")
    )
    record = {
        "time": timestamp,
        "level": level,
        "msg": text,
        "payload": {"caseId": case, **ids},
    }
    return json.dumps(record, ensure_ascii=False)


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    return spark.createDataFrame(
        _make_arrow_table(rows, schema_ddl), StructType.fromDDL(schema_ddl)
    )


def lines(spark: SparkSession, messages: Iterable[str | None]) -> DataFrame:
    """Return a DataFrame of the messages as numbered lines from a single source file."""
    rows = [("f", line_no, text) for line_no, text in enumerate(messages, 1)]
    return make_dataframe(
        spark, rows, "source_file string, line_no bigint, message string"
    )


def envelope_text(messages: Iterable[str | None]) -> str:
    k8s_metadata = {"pod_name": "pod-1", "container_image": "bot:1"}
    return "".join(
        json.dumps({"message": text, "kubernetes": k8s_metadata}) + "\n"
        for text in messages
    )


def export_text(header: Sequence[str], rows: Iterable[Sequence[str]]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", quoting=csv.QUOTE_ALL).writerows([header, *rows])
    return "\N{BYTE ORDER MARK}" + buffer.getvalue()


def _make_arrow_table(rows: Iterable[Sequence], schema_ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_archive(output_dir: Path, **tables: Iterable[Sequence]) -> Path:
    """Write the given rows to a Parquet archive. Omitted tables are written empty."""
    for name, schema_ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            _make_arrow_table(tables.get(name, ()), schema_ddl),
            output_dir / f"{name}.parquet",
        )
    return output_dir


_BLOCKS = (
    "Bienvenida",
    "Menú principal",
    "Pago inicio",
    "Pago medio",
    "Pago cobro",
    "Pago confirmado",
    "Despedida",
    "ñu",
    "Zona\t",
    "😊",
    "",
    "dos\nlíneas",
)
_RESPONSES = (
    "{}",
    '{"httpStatus":200,"data":{"a":[1,"x",{"z":null,"b":2.50}],"n":{"m":true}}}',
    '{"a.b":1,"a":{"b":2}}',
    "[1]",
    "",
    "null",
    "<html>",
    '{"a":"1","b": "2',
    '{"httpStatus":404.5}',
    '{"httpStatus":" 503 "}',
    '{"responseCode":false}',
    '{"responseCode":"KO"}',
    '{"error":"sin \\"cupo\\"; espere"}',
    '{"isError":true} x',
)
_INPUTS = ("hola", "HOLA", " Qué  tal\t", "pagar 12", "ÁRBOL", "quiero pagar", "")


def _random_message_text(rng: random.Random) -> object:
    name = rng.choice(("Saldo", "Saldo", "Saldo", "Pago", ""))
    choice = rng.choice
    common_messages = (
        step(choice(_BLOCKS)),
        step(choice(_BLOCKS[:7])),
        jump_message(choice(_BLOCKS)),
        step(_BLOCKS[1]),
        call_message(
            choice(_RESPONSES),
            name,
            choice(("{}", '{"k":"v"}')),
            choice((0, 7, 7, 9, 4096, 10**12)),
        ),
        call_message(choice(_RESPONSES)),
        service_message(choice(_RESPONSES), name),
        assign(
            choice(("saldo", "plan", "textoMenu", "body", "url", "opcionSeleccionada")),
            choice(("1", "2", "", "a\r\nb")),
        ),
        assign("texto", "Elige"),
        typed_input_message(choice(_INPUTS)),
        button_press_message(choice("12")),
        FALLBACK,
    )
    rare_messages = (
        OPENING,
        CLOSING,
        RULE_ERROR,
        DEAD_END,
        f"{RULE_ERROR}. {DEAD_END}",
        f"{step('A')} {RULE_ERROR}",
        "Hubo un error al invocar a la API de integración Pago",
        f"El caso es nuevo. {CLOSING}",
        "A ya fue visitado en esta ejecución. Se detiene la ejecución",
        f"ya fue visitado en esta ejecución {FALLBACK}",
        segment(choice(("Prepago", "a => b", ""))),
        "Segmentación de la cuenta",
        "Se estableció el valor de la variable x",
        "Se invocó a la integración Pago y respondió {}",
        "bloque actual: A",
        f"Cola de {rng.randrange(99)}\tavisos",
        " ",
        "",
        None,
    )
    return choice(common_messages if rng.random() < 0.85 else rare_messages)


def _make_edge_case_messages(
    rng: random.Random, count: int
) -> list[tuple[float, str | None]]:
    """Generate skewed messages (a third share one case ID) with timestamps at or near the jobs' thresholds."""
    messages: list[tuple[float, str | None]] = []
    while len(messages) < count:
        case = rng.choice(
            (
                "busy",
                rng.randrange(5),
                rng.choice((str(rng.randrange(150)), "", False, None)),
            )
        )
        case_rng = random.Random(
            f"{case}{rng.randrange(1 if len(str(case)) in (2, 3) else 5)}"
        )
        seconds = case_rng.choice(
            (0, 1800, HOUR, 2 * HOUR, DAY + 61, 2 * DAY + 2 * HOUR, 9 * DAY)
        )
        seconds += rng.choice((0, 0, 0.0005, 1, 60, 61))
        text = message(
            _random_message_text(rng),
            None if rng.random() < 0.05 else seconds,
            case,
            rng.choice(("info",) * 8 + ("ERROR", None)),
            userId=rng.choice((f"u{case_rng.randrange(60)}",) * 6 + ("anon", "", None)),
            messageId=rng.choice(("m1", "m2", 3, None)),
        )
        duplicate = rng.choice(messages[-9:]) if messages else (0, None)
        malformed = (
            seconds,
            rng.choice(
                (text[: rng.randrange(len(text))], None, "arranque", "[1]", f"[{text}]")
            ),
        )
        messages += rng.choices(
            [
                (seconds, text),
                (seconds, json.dumps(json.loads(text))),
                duplicate,
                malformed,
            ],
            (80, 8, 8, 4),
        )
    return messages


def _make_edge_case_log_lines(rng: random.Random, count: int) -> list[str]:
    log_lines = []
    for _, text in _make_edge_case_messages(rng, count):
        fragments = (text or "").split(" ", rng.choice((0, 0, 0, 2, 30)))
        log_lines += [
            rng.choice(("", "", " ", "\t")) + fragment for fragment in fragments
        ]
        log_lines += rng.choice(([], [], [], [], [""], ["suelta"], ["fin}"], ["{"]))
    return log_lines


def _make_edge_case_exports(rng: random.Random) -> list[tuple[str, str]]:
    def generate_value(column: str) -> str:
        values_by_column = {
            "Duracion_ms": ("", "350.0", "7", "-0.5", "1e3"),
            "Fecha_Real": ("", "2025-03-01 10:00", "2025-03-11"),
        }
        return rng.choice(
            values_by_column.get(
                column, ("", "null", ' a;"b" ', "x\r\n\r\ny\n", "é\\", "#")
            )
        )

    files = [("suelto.csv", "a;b\r\n1;2\r\n")]
    for folder, header in EXPORT_HEADERS.items():
        rows = [[generate_value(column) for column in header] for _ in range(6)]
        valid_csv = export_text(header, rows + rows[:1])
        variants = {
            "a.csv": valid_csv,
            "a - copia.csv": valid_csv + "\r\n\r\n",
            "_b 100%+:.csv": export_text(
                [*header[::-1], "Revisor"], [row[::-1] for row in rows]
            )[1:-2],
            "corta.csv": export_text(header, [row[:3] for row in rows]),
            "a.csv.tmp": valid_csv,
            "hondo/a.csv": valid_csv,
            "vacio.csv": "",
            "cabecera.csv": export_text(header, []),
            "cortado.csv": valid_csv + '"2025;\r\nmás',
            "ancho.csv": export_text(header, [*rows, [*rows[0], "sobra"]]),
            "sin_columna.csv": export_text(header[1:], [row[1:] for row in rows]),
            "duracion.csv": export_text(header, [["x"] * len(header)]),
        }
        files += [(f"{folder}/{name}", text) for name, text in variants.items()]
    return files


def write_edge_case_archive(output_dir: Path, seed: int = 0) -> Path:
    """Write a small archive with many ties, nulls, duplicates, malformed lines and unusual file names."""
    rng = random.Random(seed)
    envelopes = [
        (
            f"logs/{rng.choice('aBé')}.json",
            line_no,
            at(
                seconds
                + rng.choice((-90.5, 30, 30, 30, 2 * HOUR, 2 * HOUR + 0.001, 3 * DAY))
            ),
            text,
            rng.choice(
                (
                    None,
                    {"container_image": "bot:1"},
                    {"pod_name": "p", "container_image": f"bot:{line_no % 3}"},
                )
            ),
        )
        for line_no, (seconds, text) in enumerate(
            _make_edge_case_messages(rng, 1500), 1
        )
    ]
    file_names = (
        "in/bot-executor-1.json",
        "in/_x/a b+%41:bot-executor",
        "bot-executor/otro.json",
        "BOT-EXECUTOR.json",
    )
    envelope_files = [
        (
            name,
            START,
            envelope_text(text for _, text in _make_edge_case_messages(rng, 120)),
        )
        for name in file_names
    ]
    envelope_files += [
        envelope_files[0],
        ("bot-executor-vacio", START, ""),
        ("bot-executor-3", START, ' \r\n{"message":\r\n{}\r\n{"message":"a"}{}\r\nx'),
    ]
    lines_by_file = {
        name: _make_edge_case_log_lines(rng, size)
        for name, size in (("a.txt", 400), ("b.v2.txt", 60), ("c.txt.bak", 9))
    }
    raw_files = {
        name: line_ending.join(_make_edge_case_log_lines(rng, 80)).encode()
        for name, line_ending in (("r.txt", "\r"), ("ñ n.txt", "\r\n"))
    }
    raw_files |= {
        "malo.txt": raw_files["r.txt"].replace(b"Pago", b"P\xe2\x82go\xff") + b"\n\n",
        "vacio.txt": b"",
        "x.log": b"{}",
    }
    rules = [
        (1, 5, ["Pago", "actual"], "a"),
        (2, 5, ["Pago"], None),
        (3, None, ["o"], "c"),
        (4, 1, ["P.go"], "d"),
    ]
    rules += [
        (5, 0, [], "e"),
        (6, 0, None, "f"),
        (7, 0, ["Pago", None], "g"),
        (8, 0, [""], "h"),
        (9, 2, ["😊"], "i"),
    ]
    return write_archive(
        output_dir,
        log_envelopes=envelopes,
        envelope_files=envelope_files,
        text_log_lines=[
            (name, 1 + 997 * index, text)
            for name, texts in lines_by_file.items()
            for index, text in enumerate(texts)
        ],
        text_log_files=raw_files.items(),
        category_files=_make_edge_case_exports(rng),
        custom_rules=rules,
    )
