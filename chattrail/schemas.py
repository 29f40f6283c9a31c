"""Schemas for the input files and output tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from chattrail import vocabulary as words


def _build_schema(
    column_names: tuple[str, ...], **type_overrides: DataType
) -> StructType:
    """Build a schema whose columns default to ``StringType`` unless overridden."""
    return StructType(
        [
            StructField(name, type_overrides.get(name, StringType()))
            for name in column_names
        ]
    )


# The envelope that the log shipper wraps around each line of the bot's output.
ENVELOPE = _build_schema(
    ("@timestamp", "time", "stream", "logtag", "message", "kubernetes"),
    kubernetes=_build_schema(("pod_name", "namespace_name", "container_image", "host")),
)

LINE_KEY = ("source_file", "line_no")

BRONZE = _build_schema(
    (
        "message",
        "ingestion_timestamp",
        "source_file",
        "line_no",
        "landed_at",
        "pod_name",
        "k8s_image",
        "Dia_Real",
    ),
    landed_at=TimestampType(),
    ingestion_timestamp=TimestampType(),
    line_no=LongType(),
)

PARSED = _build_schema(
    (
        "dia_real",
        "event_type",
        "ts_utc",
        "fecha_real",
        "intervalo_30min",
        "case_id",
        "user_id",
        "message_id",
        "log_level",
        "msg_text",
        "nav_evento",
        "nav_bloque",
        "int_nombre",
        "int_duracion_ms",
        "int_status",
        "int_tipo_error",
        "int_motivo_error",
        "int_request_raw",
        "int_response_raw",
        "int_request_legible",
        "int_response_legible",
        "var_nombre",
        "var_valor",
        "var_emisor",
        "var_es_mensaje",
        "var_es_contexto",
        "ctx_variable",
        "ctx_valor",
        "err_type",
        "err_detalle",
        "source_file",
        "line_no",
        "ingestion_timestamp",
        "rule_no",
    ),
    ts_utc=TimestampType(),
    int_duracion_ms=LongType(),
    var_es_mensaje=BooleanType(),
    var_es_contexto=BooleanType(),
    line_no=LongType(),
    ingestion_timestamp=TimestampType(),
    rule_no=IntegerType(),
)

ENRICHED = StructType([*PARSED.fields, StructField("active_block", StringType())])

MASTER = _build_schema(
    (
        "TABLA",
        "Timestamp",
        "Fecha_Para_Relacion",
        "Fecha_Visual",
        "CaseId",
        "UserId",
        "MessageId",
        "Bloque",
        "Concepto",
        "Valor_Detalle",
        "Estado",
        "Intervalo",
        "Contexto",
        "Request",
        "Response",
        "Request_Tooltip",
        "Response_Tooltip",
        "Motivo_Error",
        "Tipo_Error",
    )
)

FACTS = StructType([*MASTER.fields, StructField("dia_real", StringType())])

# Header of each category's CSV export.
EXPORT_LEADING_COLUMNS = (
    "Timestamp_Original_UTC",
    "Fecha_Real",
    "Dia_Real",
    "Intervalo_30min",
    "CaseId",
    "UserId",
    "MessageId",
)
EXPORT_HEADERS = {
    words.NAVIGATION_CATEGORY: (
        *EXPORT_LEADING_COLUMNS,
        "Evento",
        "Detalle",
        "Level",
        "Origen_Archivo",
        "Contexto",
    ),
    words.INTEGRATION_CATEGORY: (
        *EXPORT_LEADING_COLUMNS,
        "Bloque",
        "Integracion",
        "Duracion_ms",
        "Status",
        "Tipo_Error",
        "Motivo_Error",
        "Request_Raw",
        "Response_Raw",
        "Request_Legible",
        "Response_Legible",
        "Origen_Archivo",
        "Contexto",
    ),
    words.MESSAGE_CATEGORY: (
        *EXPORT_LEADING_COLUMNS,
        "Emisor",
        "Texto",
        "Variable_Origen",
        "Origen_Archivo",
        "Contexto",
    ),
    words.CONTEXT_CATEGORY: (
        *EXPORT_LEADING_COLUMNS,
        "Variable",
        "Valor",
        "Origen_Archivo",
        "Contexto",
    ),
    words.ERROR_CATEGORY: (
        *EXPORT_LEADING_COLUMNS,
        "Error_Type",
        "Detalle",
        "Origen_Archivo",
    ),
}
