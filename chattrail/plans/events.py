"""Parse log lines into typed events using narrow transformations and built-in expressions (batch or streaming)."""

from collections.abc import Callable, Collection
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, when

from chattrail import vocabulary as words
from chattrail.functions import calls, classify
from chattrail.functions.logic import map_lookup, first_match, with_costly
from chattrail.functions.text import extract_first_group, rest_of_last_line, strip
from chattrail.functions.verdicts import verdict, verdict_columns
from chattrail.plans.records import parse_records, with_rule, with_time_columns
from chattrail.session import configure


def is_type(event_type: str) -> Column:
    return col("event_type") == event_type


def is_rule(*rule_ids: int) -> Column:
    return col("rule_no").isin(*rule_ids)


def is_timed() -> Column:
    return col("ts_utc").isNotNull()


def is_failed_call() -> Column:
    return col("int_status").eqNullSafe(words.FAILED)


def is_user_message() -> Column:
    return coalesce(col("var_emisor").isin(words.USER, words.USER_BUTTON), lit(False))


def _navigation_fields(text: Column, rule: Column) -> dict[str, Column]:
    lacks_block_name = is_rule(*words.NAVIGATION_DESCRIPTIONS)
    blocks = {
        rule_id: rest_of_last_line(text, marker)
        for rule_id, marker in words.BLOCK_MARKERS.items()
    }

    def lookup_by_hint_or_rule(values: dict) -> Column:
        hint_branches = [
            (lacks_block_name & text.contains(hint), values[rule_id])
            for rule_id, hint in words.NAVIGATION_HINTS.items()
        ]
        return first_match(hint_branches).otherwise(map_lookup(rule, values))

    return {
        "nav_evento": lookup_by_hint_or_rule(words.NAVIGATION_LABELS),
        "nav_bloque": lookup_by_hint_or_rule(blocks | words.NAVIGATION_DESCRIPTIONS),
    }


def _extract_payload(
    text: Column, extractor: Callable[[Column, words.CallForm], Column]
) -> Column:
    """Extract a call's request or response using the first format whose markers match, regardless of its rule."""
    payload = first_match(
        (calls.has_payloads(text, form), extractor(text, form))
        for form in words.CALL_FORMS.values()
    )
    return when(is_rule(*words.CALL_FORMS), payload.otherwise(""))


def _call_fields(text: Column, rule: Column) -> dict[str, Column]:
    names = {
        rule_id: extract_first_group(text, form.name_pattern)
        for rule_id, form in words.CALL_FORMS.items()
    }
    return {
        "int_nombre": map_lookup(rule, names),
        "int_duracion_ms": when(is_rule(*words.CALL_FORMS), calls.duration_ms(text)),
        "int_request_raw": _extract_payload(text, calls.request),
        "verdict": verdict(col("log_level"), col("int_response_raw")),
    }


def extract_assignment_part(text: Column, group: int) -> Column:
    """Extract the stripped name (group 1) or value (group 2) of an assignment; null if the text does not match."""
    return when(
        text.rlike(words.ASSIGNMENT_PATTERN),
        strip(regexp_extract(text, words.ASSIGNMENT_PATTERN, group)),
    )


def is_bot_text(name: Column) -> Column:
    """Check whether the named variable holds a bot message."""
    return name.startswith(words.BOT_TEXT_PREFIX) | (name == words.BOT_TEXT_NAME)


def _extract_variable_name(text: Column) -> Column:
    input_variable = first_match(
        (text.contains(name), name)
        for name in (words.BUTTON_VARIABLE, words.TYPED_VARIABLE)
    )
    return when(
        is_type(words.VARIABLE),
        input_variable.otherwise(extract_assignment_part(text, 1)),
    )


def _variable_fields(text: Column, name: Column) -> dict[str, Column]:
    """Build the ``var_`` columns. The variable name determines the sender and how the value is extracted."""
    is_button = name == words.BUTTON_VARIABLE
    is_typed = name == words.TYPED_VARIABLE
    sender = (
        when(is_button, words.USER_BUTTON)
        .when(is_typed, words.USER)
        .when(is_bot_text(name), words.BOT)
    )
    value = (
        when(
            is_button,
            extract_first_group(text, r"\s+(.+?)\s+".join(words.BUTTON_MARKERS)),
        )
        .when(is_typed, rest_of_last_line(text, words.TYPED_MARKER))
        .when(
            name.isNotNull(), strip(regexp_extract(text, words.ASSIGNMENT_PATTERN, 2))
        )
    )
    return {
        "var_valor": value,
        "var_emisor": sender,
        "var_es_mensaje": sender.isNotNull(),
        "var_es_contexto": name.isNotNull()
        & sender.isNull()
        & ~name.isin(*words.TECHNICAL_VARIABLES),
    }


def _segment_fields(text: Column) -> dict[str, Column]:
    is_segment = is_rule(words.SEGMENT)
    return {
        "ctx_variable": when(is_segment, words.SEGMENT_VARIABLE),
        "ctx_valor": when(is_segment, rest_of_last_line(text, words.SEGMENT_MARKER)),
    }


def _error_fields(text: Column) -> dict[str, Column]:
    detail = when(text.contains(words.DEAD_END_HINT), words.DEAD_END_DETAIL).otherwise(
        text
    )
    return {
        "err_type": first_match(
            (text.contains(hint), words.ERROR_LABELS[rule_id])
            for rule_id, hint in words.ERROR_HINTS.items()
        ),
        "err_detalle": when(is_type(words.ENGINE_ERROR), detail),
    }


def tooltip_columns() -> dict[str, Column]:
    """Return the event tables' tooltip columns, which are copies of the raw payloads."""
    return {
        f"int_{part}_legible": col(f"int_{part}_raw")
        for part in ("request", "response")
    }


@cache
def _build_detail_projections() -> tuple[dict[str, Column], ...]:
    text, rule = col("msg_text"), col("rule_no")
    shared = {
        "int_response_raw": _extract_payload(text, calls.response),
        "var_nombre": _extract_variable_name(text),
    }
    fields = (
        _navigation_fields(text, rule)
        | _call_fields(text, rule)
        | _variable_fields(text, col("var_nombre"))
    )
    fields |= _segment_fields(text) | _error_fields(text)
    return shared, fields, verdict_columns(col("verdict")) | tooltip_columns()


def with_details(classified: DataFrame, zone: str = words.LOCAL_ZONE) -> DataFrame:
    """Add the time columns and the type-specific ``nav_``, ``int_``, ``var_``, ``ctx_`` and ``err_`` columns."""
    configure(classified.sparkSession)
    shared, fields, derived = _build_detail_projections()
    return with_time_columns(
        with_costly(with_costly(classified, **shared), **fields).withColumns(derived),
        zone,
    )


def parse_events(
    lines: DataFrame, only: Collection[int] | None = None, zone: str = words.LOCAL_ZONE
) -> DataFrame:
    """Parse lines that have a case ID and match a rule into events with all detail columns.

    ``only`` restricts the output to the given rule IDs. This is much cheaper than filtering the
    result, because a prefilter skips most other lines before they are parsed.
    """
    if only is None:
        return with_details(
            with_rule(parse_records(lines)).where("rule_no IS NOT NULL"), zone
        )
    candidates = lines.where(
        classify.may_match(
            col("message"), [rule for rule in words.RULES if rule.number in only]
        )
    )
    return with_details(
        with_rule(parse_records(candidates)).where(is_rule(*only)), zone
    )
