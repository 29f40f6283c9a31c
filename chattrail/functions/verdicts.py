"""Classify an integration call as passed or failed from its log level and response.

Integrations signal failure in many ways, and the JSON type of a signal matters: ``"isError": true``
is a failure while ``"isError": "true"`` is not. Each signal has a check function that returns either
null or a *verdict*, a struct of the failed check number and the text to quote in the error reason.
The first non-null verdict takes precedence.
"""

from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, get, lit, struct, when

from chattrail.functions.json_values import JsonDocument
from chattrail.functions.logic import let
from chattrail.functions.text import equals_any_ignore_case, truncate_to_integer
from chattrail.vocabulary import FAILED, OK, CALL_OUTCOMES

_PASSED_CHECK_NO = max(CALL_OUTCOMES)


def _make_verdict(check_no: int, detail: Column | str = "") -> Column:
    return struct(
        lit(check_no).alias("check_no"), lit(detail).cast("string").alias("quoted")
    )


def _check_http_status(kind: Column, text: Column) -> Column:
    status = when(
        text.rlike(r"\A\s*[+-]?\d+\s*\z"), text.try_cast("decimal(38,0)")
    ).when(kind.rlike("^(DECIMAL|DOUBLE)"), truncate_to_integer(text))
    return let(
        status,
        lambda code: when(code >= 500, _make_verdict(5, code)).when(
            code >= 400, _make_verdict(4, code)
        ),
    )


def _check_response_code(kind: Column, text: Column) -> Column:
    is_integer = (kind == "BIGINT") | text.rlike(r"\A-?\d{19,}\z")
    return (
        when(
            kind == "STRING",
            when(~equals_any_ignore_case(text, "ok", "200"), _make_verdict(7, text)),
        )
        .when(
            kind == "BOOLEAN",
            _make_verdict(6, when(text == "true", "True").otherwise("False")),
        )
        .when(is_integer & ~text.like("2__"), _make_verdict(6, text))
    )


def _check_error_field(kind: Column, text: Column) -> Column:
    is_error_message = (kind == "STRING") & ~equals_any_ignore_case(
        text, "", "null", "false"
    )
    return when(equals_any_ignore_case(text, "true"), _make_verdict(8)).when(
        is_error_message, _make_verdict(9, text)
    )


def _check_error_flag(check_no: int, kind: Column, text: Column) -> Column:
    return when((text == "true") & (kind == "BOOLEAN"), _make_verdict(check_no))


# Response fields that can signal failure, in order of precedence.
_FIELD_CHECKS = {
    "httpStatus": _check_http_status,
    "responseCode": _check_response_code,
    "error": _check_error_field,
    "isError": partial(_check_error_flag, 10),
    "data.error.isError": partial(_check_error_flag, 11),
}


def _evaluate_response(body: JsonDocument) -> Column:
    def check_field(path: str) -> Column:
        return let(
            body.text_of(path),
            lambda text: when(
                text.isNotNull(), _FIELD_CHECKS[path](body.type_of(path), text)
            ),
        )

    return coalesce(
        when(~body.is_valid(), _make_verdict(3)),
        *map(check_field, _FIELD_CHECKS),
        _make_verdict(_PASSED_CHECK_NO)
    )


def verdict(log_level: Column, response: Column) -> Column:
    """Return a call's verdict struct, or null if ``response`` is null. Expand it with ``verdict_columns``."""
    result = (
        when(equals_any_ignore_case(log_level, "error"), _make_verdict(1))
        .when(response.isin("", "null"), _make_verdict(2))
        .otherwise(
            let(
                JsonDocument.parse(response),
                lambda parsed: _evaluate_response(JsonDocument(response, parsed)),
            )
        )
    )
    return when(response.isNotNull(), result)


def verdict_columns(call_verdict: Column) -> dict[str, Column]:
    """Expand a verdict into ``check_no``, ``int_status``, ``int_tipo_error`` and ``int_motivo_error``."""
    check_no = call_verdict["check_no"]
    error_types, reasons = (lit(list(texts)) for texts in zip(*CALL_OUTCOMES.values()))
    return {
        "check_no": check_no,
        "int_status": when(check_no == _PASSED_CHECK_NO, OK).when(
            check_no < _PASSED_CHECK_NO, FAILED
        ),
        "int_tipo_error": get(error_types, check_no - 1),
        "int_motivo_error": concat(get(reasons, check_no - 1), call_verdict["quoted"]),
    }
