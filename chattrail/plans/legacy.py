"""Legacy parser for text-log records, used by the five category exports.

It shares its sixteen rules with ``plans.events`` but extracts values differently, converts timestamps
with a fixed offset, and forward-fills blocks only within a file. ``profile_differences`` lists the
records whose category or value differs between the two parsers.
"""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from chattrail import schemas
from chattrail import vocabulary as words
from chattrail.functions import calls, times
from chattrail.functions.json_values import JsonDocument
from chattrail.functions.logic import map_lookup, first_match, with_costly
from chattrail.functions.text import (
    substring_after_last,
    extract_first_section,
    replace_line_breaks,
)
from chattrail.functions.tooltips import tooltip
from chattrail.functions.verdicts import verdict, verdict_columns
from chattrail.operators.ordered import Ordering
from chattrail.plans.blocks import forward_fill_blocks
from chattrail.plans.events import (
    extract_assignment_part,
    is_bot_text,
    is_rule,
    with_details,
)
from chattrail.plans.facts import with_category
from chattrail.plans.records import parse_records, with_rule
from chattrail.session import configure

RECORD_COLUMNS = (
    *schemas.EXPORT_LEADING_COLUMNS,
    "Level",
    "msg_text",
    "rule_no",
    "Origen_Archivo",
    "line_no",
)
NO_CATEGORY = "none"

_FILE_CASE_ORDER = Ordering(("Origen_Archivo", "CaseId"), ("line_no",))
_COLUMN_RENAMES = {
    "time_text": "Timestamp_Original_UTC",
    "case_id": "CaseId",
    "user_id": "UserId",
    "message_id": "MessageId",
    "log_level": "Level",
    "file_name": "Origen_Archivo",
}


def _has_case_id() -> Column:
    """Check for a truthy case ID: "", 0, false, [] and {} count as missing; the strings "0" and "false" do not."""
    case_id = col("case_id")
    message = col("message")
    is_string = (
        JsonDocument(message, JsonDocument.parse(message)).type_of("payload.caseId")
        == "STRING"
    )
    return when(
        case_id.rlike(r"\A(-?0(\.0+)?|false|\[\]|\{\})\z"), is_string
    ).otherwise(case_id != "")


def _parse(reassembled: DataFrame) -> DataFrame:
    configure(reassembled.sparkSession)
    return parse_records(reassembled.withColumnRenamed("record_text", "message"))


def _classify(records: DataFrame) -> DataFrame:
    return with_rule(
        with_costly(
            records, msg_text=when(_has_case_id(), replace_line_breaks(col("msg_text")))
        )
    )


def classify_records(reassembled: DataFrame) -> DataFrame:
    """Return the ``RECORD_COLUMNS`` of reassembled records that have a case ID and match a rule."""
    timestamp = col("_instant")
    return (
        _classify(_parse(reassembled))
        .where("rule_no IS NOT NULL")
        .transform(with_costly, _instant=times.parse_legacy_timestamp(col("time_text")))
        .withColumns(
            {
                "Fecha_Real": times.format_local_timestamp(
                    timestamp, words.LEGACY_ZONE
                ),
                "Dia_Real": times.local_day(timestamp, words.LEGACY_ZONE),
                "Intervalo_30min": times.half_hour_label(timestamp, words.LEGACY_ZONE),
            }
        )
        .withColumnsRenamed(_COLUMN_RENAMES)
        .select(*RECORD_COLUMNS)
    )


@cache
def _category_predicates() -> dict[str, Column]:
    """Map each category to the predicate that selects its records."""
    name = extract_assignment_part(col("msg_text"), 1)
    is_assignment = is_rule(words.ASSIGNMENT)
    is_business = ~is_bot_text(name) & ~name.isin(*words.TECHNICAL_VARIABLES)
    return {
        words.NAVIGATION_CATEGORY: is_rule(*words.NAVIGATION_LABELS),
        words.INTEGRATION_CATEGORY: is_rule(*words.CALL_FORMS),
        words.MESSAGE_CATEGORY: is_rule(words.BUTTON, words.TYPED_TEXT)
        | (is_assignment & is_bot_text(name)),
        words.CONTEXT_CATEGORY: is_rule(words.SEGMENT) | (is_assignment & is_business),
        words.ERROR_CATEGORY: is_rule(*words.ERROR_LABELS),
    }


def category() -> Column:
    """Return the record's category, or null if none matches."""
    return first_match(
        (predicate, name) for name, predicate in _category_predicates().items()
    )


@cache
def _values_by_rule() -> dict[int, Column | str]:
    """Map each rule ID to its value expression: the block, response, text, variable value or error detail."""
    text = col("msg_text")
    invocation = words.CALL_FORMS[words.INVOCATION]
    service = words.CALL_FORMS[words.SERVICE_CALL]
    return {
        **{
            rule_id: substring_after_last(text, marker)
            for rule_id, marker in words.BLOCK_MARKERS.items()
        },
        **words.NAVIGATION_DESCRIPTIONS,
        words.INVOCATION: when(
            text.contains(invocation.response), calls.response(text, invocation)
        ).otherwise(""),
        words.SERVICE_CALL: when(
            calls.has_payloads(text, service), calls.response(text, service)
        ).otherwise(""),
        words.ASSIGNMENT: extract_assignment_part(text, 2),
        words.BUTTON: extract_first_section(text, *words.BUTTON_MARKERS),
        words.TYPED_TEXT: substring_after_last(text, words.TYPED_MARKER),
        words.SEGMENT: substring_after_last(text, words.SEGMENT_MARKER),
        words.RULE_ERROR: text,
        words.API_ERROR: text,
        words.DEAD_END: words.DEAD_END_DETAIL,
    }


def _value(rule_ids: Iterable[int]) -> Column:
    """Return the record's value if its rule is in ``rule_ids``, otherwise null."""
    return map_lookup(
        col("rule_no"), {rule_id: _values_by_rule()[rule_id] for rule_id in rule_ids}
    )


def _navigation_columns(rule: Column, text: Column) -> dict[str, Column]:
    step_caption = concat(
        lit(f"{words.BLOCK_MARKERS[words.STEP]} "), _value([words.STEP])
    )
    return {
        "Evento": map_lookup(rule, words.NAVIGATION_LABELS),
        "Detalle": _value(words.NAVIGATION_LABELS),
        "Contexto": when(is_rule(words.STEP), step_caption).otherwise(text),
    }


def _message_columns(rule: Column, text: Column) -> dict[str, Column]:
    name = extract_assignment_part(text, 1)
    rule_ids = (words.ASSIGNMENT, words.BUTTON, words.TYPED_TEXT)

    def lookup_by_rule(*values: object) -> Column:
        return map_lookup(rule, dict(zip(rule_ids, values)))

    return {
        "Emisor": lookup_by_rule(words.BOT, words.USER_BUTTON, words.USER),
        "Texto": _value(rule_ids),
        "Variable_Origen": lookup_by_rule(
            name, words.BUTTON_VARIABLE, words.TYPED_VARIABLE
        ),
        "Contexto": lookup_by_rule(
            concat(lit(words.ASSIGNMENT_CAPTION), name), text, words.TYPED_CAPTION
        ),
    }


def _context_columns(text: Column) -> dict[str, Column]:
    name = extract_assignment_part(text, 1)
    is_segment = is_rule(words.SEGMENT)
    return {
        "Variable": when(is_segment, words.SEGMENT_VARIABLE).otherwise(name),
        "Valor": _value([words.ASSIGNMENT, words.SEGMENT]),
        "Contexto": when(is_segment, text).otherwise(
            concat(lit(words.ASSIGNMENT_CAPTION), name)
        ),
    }


@cache
def plain_cells() -> dict[str, dict[str, Column]]:
    """Return the category-specific columns for the four categories whose rows depend on a single record."""
    rule, text = col("rule_no"), col("msg_text")
    return {
        words.NAVIGATION_CATEGORY: _navigation_columns(rule, text),
        words.MESSAGE_CATEGORY: _message_columns(rule, text),
        words.CONTEXT_CATEGORY: _context_columns(text),
        words.ERROR_CATEGORY: {
            "Error_Type": map_lookup(rule, words.ERROR_LABELS),
            "Detalle": _value(words.ERROR_LABELS),
        },
    }


def _build_category_table(
    records: DataFrame, name: str, **columns: Column
) -> DataFrame:
    category_records = records.where(_category_predicates()[name]).withColumns(
        columns or plain_cells()[name]
    )
    return category_records.select(*schemas.EXPORT_HEADERS[name], "line_no")


def navigation(records: DataFrame) -> DataFrame:
    """Build the navigation export: steps, jumps, loops, starts, ends and fallbacks."""
    return _build_category_table(records, words.NAVIGATION_CATEGORY)


def extract_call_payloads(records: DataFrame) -> DataFrame:
    """Filter to integration calls and add the raw request, the raw response and a tooltip for each."""
    text = col("msg_text")
    request = first_match(
        (is_rule(rule_id) & calls.has_payloads(text, form), calls.request(text, form))
        for rule_id, form in words.CALL_FORMS.items()
    )
    return (
        records.where(is_rule(*words.CALL_FORMS))
        .transform(
            with_costly,
            Request_Raw=request.otherwise(""),
            Response_Raw=_value(words.CALL_FORMS),
        )
        .withColumns(
            {
                "Request_Legible": tooltip(col("Request_Raw")),
                "Response_Legible": tooltip(col("Response_Raw")),
            }
        )
    )


def build_integrations(records: DataFrame) -> DataFrame:
    """Build the integration export: calls with their status and the latest preceding block in the same case and file.

    ``records`` is scanned twice and should be materialized.
    """
    text = col("msg_text")
    blocks_and_calls = _FILE_CASE_ORDER.sliced_by_range(
        records.where(is_rule(*words.BLOCK_MARKERS, *words.CALL_FORMS))
    )
    with_blocks = forward_fill_blocks(
        blocks_and_calls, _FILE_CASE_ORDER, Bloque=_value(words.BLOCK_MARKERS)
    )
    classified_calls = with_costly(
        extract_call_payloads(with_blocks),
        verdict=verdict(col("Level"), col("Response_Raw")),
    )
    status_columns = verdict_columns(col("verdict"))
    name = map_lookup(
        col("rule_no"),
        {
            rule_id: extract_first_section(text, form.name_start, form.name_end)
            for rule_id, form in words.CALL_FORMS.items()
        },
    )
    return _build_category_table(
        classified_calls,
        words.INTEGRATION_CATEGORY,
        Integracion=name,
        Duracion_ms=calls.duration_ms(text),
        Status=status_columns["int_status"],
        Tipo_Error=status_columns["int_tipo_error"],
        Motivo_Error=status_columns["int_motivo_error"],
        Contexto=concat(lit(words.CALL_CAPTION), name),
    )


def messages(records: DataFrame) -> DataFrame:
    """Build the message export: bot messages, button presses and typed user input."""
    return _build_category_table(records, words.MESSAGE_CATEGORY)


def context(records: DataFrame) -> DataFrame:
    """Build the context export: business variables and customer segments."""
    return _build_category_table(records, words.CONTEXT_CATEGORY)


def engine_errors(records: DataFrame) -> DataFrame:
    """Build the export of internal bot engine errors."""
    return _build_category_table(records, words.ERROR_CATEGORY)


def profile_differences(reassembled: DataFrame) -> DataFrame:
    """Return records whose category or value differs between the legacy and current parsers.

    Both parsers are evaluated on the same row to avoid a join.
    """
    current = with_category(with_details(with_rule(_parse(reassembled)))).select(
        "file_name",
        "line_no",
        "message",
        "case_id",
        "log_level",
        "msg_text",
        coalesce("category", lit(NO_CATEGORY)).alias("current_category"),
        col("detail").alias("current_value"),
    )
    legacy = with_costly(
        _classify(current), legacy_category=category().otherwise(NO_CATEGORY)
    )
    error_type = verdict_columns(verdict(col("log_level"), _value(words.CALL_FORMS)))[
        "int_tipo_error"
    ]
    value = when(
        col("legacy_category") != NO_CATEGORY,
        coalesce(error_type, _value(_values_by_rule())),
    )
    comparison = with_costly(legacy, legacy_value=value).select(
        "file_name",
        "line_no",
        "legacy_category",
        "current_category",
        "legacy_value",
        "current_value",
    )
    return comparison.where(
        "legacy_category != current_category OR legacy_value IS DISTINCT FROM current_value"
    )
