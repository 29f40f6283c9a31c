"""Build the fact table, which maps all business events to a common schema, and assign the live categories."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from chattrail import schemas
from chattrail import vocabulary as words
from chattrail.functions.logic import map_lookup, first_match
from chattrail.functions.times import utc_text
from chattrail.functions.tooltips import tooltip
from chattrail.operators.ordered import Ordering
from chattrail.plans.blocks import CASE_ORDER, with_active_block
from chattrail.plans.events import is_type
from chattrail.workspace import stored

# Fact columns copied directly from events, mapped to their source columns.
_SOURCE_COLUMN_MAP = {
    "Fecha_Para_Relacion": "fecha_real",
    "Fecha_Visual": "fecha_real",
    "CaseId": "case_id",
    "UserId": "user_id",
    "MessageId": "message_id",
    "Intervalo": "intervalo_30min",
    "Request": "int_request_raw",
    "Response": "int_response_raw",
    "Request_Tooltip": "int_request_raw",
    "Response_Tooltip": "int_response_raw",
    "Motivo_Error": "int_motivo_error",
    "Tipo_Error": "int_tipo_error",
    "dia_real": "dia_real",
}
# Event columns that the fact table does not use.
_UNUSED_COLUMNS = {
    "ingestion_timestamp",
    "int_request_legible",
    "int_response_legible",
    "var_emisor",
    "var_es_mensaje",
    "rule_no",
}


def is_fact() -> Column:
    """Check whether an event belongs in the fact table; only dialogue and technical variables are excluded."""
    return ~is_type(words.VARIABLE) | col("var_es_contexto")


def format_duration(duration: Column) -> Column:
    return concat(coalesce(duration, lit(0)), lit(" ms"))


def _columns_by_event_type() -> dict[str, dict[str, Column | str]]:
    """Map each event type to the expressions for its six type-specific fact columns."""
    context = {
        "TABLA": words.CONTEXT_CATEGORY,
        "Bloque": words.NO_BLOCK,
        "Estado": words.INFO_STATE,
        "Contexto": col("msg_text"),
    }
    return {
        words.NAVIGATION: {
            "TABLA": words.NAVIGATION_CATEGORY,
            "Bloque": col("nav_bloque"),
            "Concepto": col("nav_evento"),
            "Valor_Detalle": col("nav_bloque"),
            "Estado": col("log_level"),
            "Contexto": col("msg_text"),
        },
        words.INTEGRATION: {
            "TABLA": words.INTEGRATION_CATEGORY,
            "Bloque": col("active_block"),
            "Concepto": col("int_nombre"),
            "Valor_Detalle": format_duration(col("int_duracion_ms")),
            "Estado": col("int_status"),
            "Contexto": concat(lit(words.CALL_CAPTION), "int_nombre"),
        },
        words.VARIABLE: context
        | {"Concepto": col("var_nombre"), "Valor_Detalle": col("var_valor")},
        words.CONTEXT: context
        | {"Concepto": col("ctx_variable"), "Valor_Detalle": col("ctx_valor")},
        words.ENGINE_ERROR: {
            "TABLA": words.ERROR_CATEGORY,
            "Bloque": words.SYSTEM_BLOCK,
            "Concepto": col("err_type"),
            "Valor_Detalle": col("err_detalle"),
            "Estado": words.CRITICAL_STATE,
            "Contexto": words.INTERNAL_FAILURE,
        },
    }


@cache
def _fact_columns() -> list[Column]:
    shared = {name: col(source) for name, source in _SOURCE_COLUMN_MAP.items()} | {
        "Timestamp": utc_text(col("ts_utc"))
    }
    by_type = _columns_by_event_type()

    def lookup_by_type(name: str) -> Column:
        return map_lookup(
            col("event_type"),
            {event_type: columns[name] for event_type, columns in by_type.items()},
        )

    return [
        (shared[name] if name in shared else lookup_by_type(name)).alias(name)
        for name in schemas.FACTS.names
    ]


def to_facts(enriched: DataFrame, *extra_columns: str) -> DataFrame:
    """Project events that already have ``active_block`` to facts plus ``extra_columns`` (batch or streaming)."""
    return enriched.where(is_fact()).select(*_fact_columns(), *extra_columns)


def facts_without_block(events: DataFrame) -> DataFrame:
    """Build facts without ``Bloque``, the only column that requires a shuffle."""
    return to_facts(events.withColumn("active_block", lit(words.UNKNOWN_BLOCK))).drop(
        "Bloque"
    )


def build_facts(
    events: DataFrame,
    *extra_columns: str,
    order: Ordering = CASE_ORDER,
    readable_tooltips: bool = False,
) -> DataFrame:
    """Build facts plus ``extra_columns`` from a full event history, resolving active blocks using ``order``.

    Only integration calls need an active block, so the shuffle is limited to calls and five columns of the
    navigation events; all other facts bypass it. ``readable_tooltips`` formats call payloads as
    ``key: value`` items instead of raw text.
    """
    required_columns = dict.fromkeys(
        name
        for name in (*schemas.PARSED.names, *order.columns, *extra_columns)
        if name not in _UNUSED_COLUMNS
    )
    events = stored(events.where(is_fact()).select(*required_columns))
    is_call = is_type(words.INTEGRATION)
    navigation = events.where(is_type(words.NAVIGATION)).select(
        *order.columns, "nav_bloque"
    )
    enriched = with_active_block(
        events.where(is_call).unionByName(navigation, allowMissingColumns=True), order
    )
    calls = to_facts(enriched.where(is_call), *extra_columns)
    if readable_tooltips:
        calls = calls.withColumns(
            {f"{name}_Tooltip": tooltip(col(name)) for name in ("Request", "Response")}
        )
    return calls.union(
        to_facts(
            events.where(~is_call).withColumn("active_block", lit(None)), *extra_columns
        )
    )


def with_category(events: DataFrame) -> DataFrame:
    """Add each event's ``category``, ``concept`` and ``detail``; all are null for technical variables.

    Unlike the fact table, the categories include dialogue messages.
    """
    mappings = (
        (
            is_type(words.NAVIGATION),
            words.NAVIGATION_CATEGORY,
            "nav_evento",
            "nav_bloque",
        ),
        (
            is_type(words.INTEGRATION),
            words.INTEGRATION_CATEGORY,
            "int_nombre",
            "int_tipo_error",
        ),
        (col("var_es_mensaje"), words.MESSAGE_CATEGORY, "var_emisor", "var_valor"),
        (col("var_es_contexto"), words.CONTEXT_CATEGORY, "var_nombre", "var_valor"),
        (is_type(words.CONTEXT), words.CONTEXT_CATEGORY, "ctx_variable", "ctx_valor"),
        (is_type(words.ENGINE_ERROR), words.ERROR_CATEGORY, "err_type", "err_detalle"),
    )
    return events.withColumns(
        {
            "category": first_match(
                (condition, category) for condition, category, _, _ in mappings
            ),
            "concept": first_match(
                (condition, col(concept)) for condition, _, concept, _ in mappings
            ),
            "detail": first_match(
                (condition, col(detail)) for condition, _, _, detail in mappings
            ),
        }
    )
