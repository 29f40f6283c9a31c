"""Tests for parsing individual log lines. All messages are synthetic, and many are edge cases."""

import json
from datetime import datetime

from pyspark.sql.functions import col

from chattrail.functions.times import utc_text
from chattrail.plans.events import parse_events
from chattrail.plans.quality import rejected_lines
from chattrail.plans.records import parse_records, with_time_columns
from chattrail.vocabulary import RULES
from tests import made_up
from tests.compare import collect_rows
from tests.made_up import (
    assign,
    call_message,
    jump_message,
    message,
    button_press_message,
    segment,
    service_message,
    step,
    typed_input_message,
)


def collect_by_input(df, inputs, *columns):
    """Map each input to the selected column values of its output row, or None if it produced no row."""
    values_by_line = {
        line_no: values[0] if len(values) == 1 else tuple(values)
        for line_no, *values in collect_rows(df.select("line_no", *columns))
    }
    return {
        input_value: values_by_line.get(line_no)
        for line_no, input_value in enumerate(inputs, 1)
    }


def read(spark, texts, *columns):
    return collect_by_input(
        parse_events(made_up.lines(spark, map(message, texts))), texts, *columns
    )


def test_records_require_valid_json_object_with_case_id(spark):
    expected = {
        '{"payload":{"caseId":12}}': "12",
        '{"x":[1],"payload":{"y":{"caseId":1},"caseId":"\\u00f1"}}': "ñ",
        '{"payload":{"caseId":false}}': "false",
        '{"payload":{"caseId":""}}': "",
        '{"payload":{"caseId":123456789012345678901234567890}}': "123456789012345678901234567890",
        '{"payload":{"caseId":null}}': None,
        '{"payload":{"CaseId":1}}': None,
        '{"payload":"{\\"caseId\\":1}"}': None,
        '{"payload":[{"caseId":1}]}': None,
        '[{"payload":{"caseId":1}}]': None,
        '{"payload":{"caseId":1},"msg":"cut': None,
        '{"payload":{"caseId":1}': None,
        "{'payload':{'caseId':1}}": None,
        "": None,
        None: None,
    }
    assert (
        collect_by_input(
            parse_records(made_up.lines(spark, expected)), expected, "case_id"
        )
        == expected
    )


def test_every_rejected_line_has_a_reason(spark):
    expected = {
        None: "no_message",
        "": "bad_json",
        "[{}]": "bad_json",
        '{"a":1': "bad_json",
        ' {"payload":"x"}': "no_case",
        message(None): "no_text",
        message(""): "unclassified",
        message(step("A")): None,
    }
    assert (
        collect_by_input(
            rejected_lines(made_up.lines(spark, expected)), expected, "reason"
        )
        == expected
    )


def test_parses_timestamps_and_derives_local_time_columns(spark):
    all_nulls = (None,) * 4
    expected = {
        "2025-03-04T04:59:59.9999999Z": (
            "2025-03-04 04:59:59.999999",
            "2025-03-03 23:59:59.999",
            "2025-03-03",
            "23:30",
        ),
        "2025-03-04T05:00:00Z": (
            "2025-03-04 05:00:00",
            "2025-03-04 00:00:00.000",
            "2025-03-04",
            "00:00",
        ),
        "2025-03-09 02:29:59.120": (
            "2025-03-09 02:29:59.12",
            "2025-03-08 21:29:59.120",
            "2025-03-08",
            "21:00",
        ),
        "2025-03-09T02:30:00.5-05:00": (
            "2025-03-09 07:30:00.5",
            "2025-03-09 02:30:00.500",
            "2025-03-09",
            "02:30",
        ),
        "1970-01-01T05:44:00+0530": (
            "1970-01-01 00:14:00",
            "1969-12-31 19:14:00.000",
            "1969-12-31",
            "19:00",
        ),
        "2025-02-30T10:00:00Z": all_nulls,
        "2025-03-04T25:00:00Z": all_nulls,
        "now": all_nulls,
        2025: all_nulls,
        1741000000000: all_nulls,
        None: all_nulls,
    }
    lines = made_up.lines(
        spark,
        (json.dumps({"time": time, "payload": {"caseId": 1}}) for time in expected),
    )
    result_df = with_time_columns(parse_records(lines))
    assert (
        collect_by_input(
            result_df,
            expected,
            utc_text(col("ts_utc")),
            "fecha_real",
            "dia_real",
            "intervalo_30min",
        )
        == expected
    )
    assert collect_by_input(result_df, expected, "ts_utc")[
        "2025-03-04T05:00:00Z"
    ] == datetime(2025, 3, 4, 5)


def test_supports_custom_time_zone(spark):
    events = parse_events(
        made_up.lines(spark, [message(step("A"))]), zone="Asia/Kathmandu"
    )
    assert collect_rows(events.select("fecha_real", "intervalo_30min")) == [
        ("2025-03-11 09:45:00.000", "09:30")
    ]


def test_first_matching_rule_takes_precedence(spark):
    expected = {" … ".join(reversed(rule.needles)): rule.number for rule in RULES}
    expected |= {
        call_message(step("A")): 1,
        assign("textoLimpio", "x"): 10,
        "A ya fue visitado en esta ejecución": None,
        "bloque actual: A": None,
        "Termino el procesamiento del flujo": None,
        "x" * 300_000 + step("A"): 1,
    }
    assert read(spark, expected, "rule_no") == expected


def test_rule_filter_matches_unicode_escaped_text(spark):
    escaped_messages = [
        json.dumps(json.loads(message(jump_message("A")))),
        message(step("B")).replace("Bloque", "\\u0042loque"),
    ]
    lines = made_up.lines(
        spark, [*escaped_messages, message(call_message(), userId=step("C"))]
    )
    assert collect_rows(parse_events(lines, only=(1, 2)).select("nav_bloque")) == [
        ("A",),
        ("B",),
    ]


def test_parses_navigation_events(spark):
    expected = {
        step(" Menú \t "): ("Paso por Bloque", "Menú \t"),
        step(step("A")): ("Paso por Bloque", step("A")),
        step("A\n"): ("Paso por Bloque", "A"),
        step("A\nB"): ("Paso por Bloque", ""),
        jump_message("\nA"): ("Salto a Bloque", "A"),
        made_up.CLOSING: ("Fin de Flujo", "Cierre normal del procesamiento"),
        f"{made_up.CLOSING}. El caso es nuevo": (
            "Inicio de Caso",
            "Apertura de caso/sesión",
        ),
        f"{made_up.OPENING} ya fue visitado en esta ejecución": (
            "Bucle Detectado",
            "El sistema detuvo la ejecución por seguridad",
        ),
    }
    assert read(spark, expected, "nav_evento", "nav_bloque") == expected


def test_parses_integration_call_fields(spark):
    call_prefix = "Se invocó a la integración"
    expected = {
        call_message(" ñ😊\n", "Más saldo", "\t{é} ", 12): (
            "Más saldo",
            "{é}",
            "ñ😊",
            12,
        ),
        call_message('{"total": 7}', total=9): ("Saldo", "{}", '{"total": 7}', 7),
        call_message(total=2**63): ("Saldo", "{}", "{}", None),
        service_message("x en tiempos y"): ("Clima", '{"q":1}', "x en tiempos y", None),
        f"{call_prefix} A con datos 1 y respondió 2": ("A", "1", "2", None),
        f"{call_prefix} A y respondió 2": ("", "", "", None),
        f"{call_prefix} A y respondió 2 con datos 1": (
            "A y respondió 2",
            "",
            "2 con datos 1",
            None,
        ),
        f"{call_prefix} A con datos 1 en tiempos 3 y respondió 2": (
            "A",
            "1 en tiempos 3",
            "",
            None,
        ),
        f"{call_prefix} A Para los datos => 1 Devuelve => 2": ("", "1", "2", None),
    }
    assert (
        read(
            spark,
            expected,
            "int_nombre",
            "int_request_raw",
            "int_response_raw",
            "int_duracion_ms",
        )
        == expected
    )


def test_response_classification_respects_json_types(spark):
    invalid_json = (3, "La respuesta no es un JSON válido")
    success = (12, "")
    expected = {
        **dict.fromkeys(
            ["", "null"], (2, "La integración no devolvió respuesta (Posible Timeout)")
        ),
        **dict.fromkeys(
            [
                "NULL",
                "NaN",
                "{} x",
                "1,2",
                "1] [2",
                "{'a':1}",
                '{"a":1,}',
                "01",
                '{"a":"\t"}',
            ],
            invalid_json,
        ),
        '{"httpStatus":499.9}': (4, "HTTP Status 499"),
        '{"httpStatus":" +0404 ","error":true}': (4, "HTTP Status 404"),
        '{"httpStatus":5e2}': (5, "HTTP Status 500"),
        '{"httpStatus":200,"httpStatus":99999999999999999999}': (
            5,
            "HTTP Status 99999999999999999999",
        ),
        '{"responseCode":-200}': (6, "responseCode numérico interno: -200"),
        '{"responseCode":0}': (6, "responseCode numérico interno: 0"),
        '{"responseCode":99999999999999999999}': (
            6,
            "responseCode numérico interno: 99999999999999999999",
        ),
        '{"responseCode":false}': (6, "responseCode numérico interno: False"),
        '{"responseCode":"201"}': (7, "responseCode texto interno: 201"),
        '{"responseCode":""}': (7, "responseCode texto interno: "),
        '{"responseCode":"ok\\n"}': (7, "responseCode texto interno: ok\n"),
        '{"responseCode":"oK","error":"True"}': (8, "Campo 'error' es True"),
        '{"error":" sin \\"cupo\\""}': (9, 'Mensaje API:  sin "cupo"'),
        '{"error":{"a":1,"a":2},"isError":true}': (
            10,
            "Campo 'isError' principal es True",
        ),
        '{"data":{"error":{"isError":true}}}': (
            11,
            "Campo anidado 'data.error.isError' es True",
        ),
        **dict.fromkeys(
            ["7", '"x"', '[{"error":true}]', '{"HttpStatus":500}', '{"data":"x"}'],
            success,
        ),
        **{
            f'{{"httpStatus":{value}}}': success
            for value in ("399.99999999999", '"404.0"', "true", "-500", "[500]")
        },
        **{
            f'{{"responseCode":{value}}}': success
            for value in ("299", "500.0", "5e2", "null", '"200"', "{}")
        },
        **{
            f'{{"error":{value},"isError":"true"}}': success
            for value in ('""', '"NULL"', '"False"', "1", "[]")
        },
    }
    lines = made_up.lines(
        spark, (message(service_message(response)) for response in expected)
    )
    assert (
        collect_by_input(parse_events(lines), expected, "check_no", "int_motivo_error")
        == expected
    )


def test_parses_variable_assignments(spark):
    expected = {
        assign("saldo", " 7\t"): ("saldo", "7", None, False, True),
        assign("saldo", "7\r\n8"): ("saldo", "7", None, False, True),
        assign("saldo", "7\x858"): ("saldo", "7\x858", None, False, True),
        assign("textoMenu", "Hola"): ("textoMenu", "Hola", "Bot", True, False),
        assign("Body", ""): ("Body", "", None, False, True),
        assign("bodyLength", "4"): ("bodyLength", "4", None, False, False),
        assign("nota", "opcionSeleccionada"): (
            "opcionSeleccionada",
            "",
            "Usuario (Botón)",
            True,
            False,
        ),
        assign("textoLimpio", "sí"): ("textoLimpio", "sí", "Usuario", True, False),
        button_press_message("2"): (
            "opcionSeleccionada",
            "2",
            "Usuario (Botón)",
            True,
            False,
        ),
        typed_input_message("una expresión rara"): (
            "textoLimpio",
            "una expresión rara",
            "Usuario",
            True,
            False,
        ),
        "Se estableció el valor de la variable x": (None, None, None, False, False),
        step("textoLimpio"): (None, None, None, False, False),
    }
    assert (
        read(
            spark,
            expected,
            "var_nombre",
            "var_valor",
            "var_emisor",
            "var_es_mensaje",
            "var_es_contexto",
        )
        == expected
    )


def test_parses_segments_and_engine_errors(spark):
    syntax_error = "SyntaxError (Regla Bot)"
    dead_end_detail = "El usuario se quedó estancado porque falta flecha de diseño"
    expected = {
        segment("a => b "): ("a => b", None, None),
        "Segmentación de la cuenta": ("", None, None),
        made_up.RULE_ERROR: (None, syntax_error, made_up.RULE_ERROR),
        f"{made_up.RULE_ERROR}. No se continuara la ejecucion": (
            None,
            syntax_error,
            dead_end_detail,
        ),
        made_up.DEAD_END: (None, "Flujo Roto (Sin transición)", dead_end_detail),
        step(made_up.RULE_ERROR): (None, syntax_error, None),
    }
    assert read(spark, expected, "ctx_valor", "err_type", "err_detalle") == expected
