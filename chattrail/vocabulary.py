"""The phrases that the bot writes to its logs, and the labels that dashboards expect for them.

All values are case- and accent-sensitive; some phrases really are logged without their accents.
"""

from typing import NamedTuple

LOCAL_ZONE = "America/Bogota"
LEGACY_ZONE = "-05:00"

# Event types.
NAVIGATION = "navigation"
INTEGRATION = "integration"
VARIABLE = "variable"
CONTEXT = "context"
ENGINE_ERROR = "engine_error"

# Rule IDs, one per message format.
STEP = 1
JUMP = 2
LOOP = 3
LOG_START = 4
NEW_CASE = 5
FLOW_END = 6
FALLBACK = 7
INVOCATION, SERVICE_CALL = 8, 9
ASSIGNMENT, BUTTON, TYPED_TEXT = 10, 11, 12
SEGMENT = 13
RULE_ERROR, API_ERROR, DEAD_END = 14, 15, 16


class Rule(NamedTuple):
    """Classification rule that matches messages containing every substring in ``needles``."""

    number: int
    event_type: str
    needles: tuple[str, ...]


# Message classification rules, in order of precedence.
RULES = (
    Rule(STEP, NAVIGATION, ("Bloque actual:",)),
    Rule(JUMP, NAVIGATION, ("Se continuará la ejecución en el bloque",)),
    Rule(
        LOOP,
        NAVIGATION,
        ("ya fue visitado en esta ejecución", "Se detiene la ejecución"),
    ),
    Rule(LOG_START, NAVIGATION, ("Inicio logueo de nuevo caso",)),
    Rule(NEW_CASE, NAVIGATION, ("El caso es nuevo, iniciamos",)),
    Rule(FLOW_END, NAVIGATION, ("Terminó el procesamiento del flujo",)),
    Rule(
        FALLBACK, NAVIGATION, ("No se encontro ninguna opcion del menu que coincida",)
    ),
    Rule(INVOCATION, INTEGRATION, ("Se invocó a la integración",)),
    Rule(SERVICE_CALL, INTEGRATION, ("El servicio =>",)),
    Rule(ASSIGNMENT, VARIABLE, ("Se estableció el valor de la variable",)),
    Rule(BUTTON, VARIABLE, ("hay que establecer el valor", "opcionSeleccionada")),
    Rule(TYPED_TEXT, VARIABLE, ("textoLimpio", "Se estableció")),
    Rule(SEGMENT, CONTEXT, ("Segmentación de la cuenta",)),
    Rule(RULE_ERROR, ENGINE_ERROR, ("produjo un error: SyntaxError",)),
    Rule(
        API_ERROR, ENGINE_ERROR, ("Hubo un error al invocar a la API de integración",)
    ),
    Rule(
        DEAD_END,
        ENGINE_ERROR,
        (
            "No se continuara la ejecucion del caso porque no hay una transicion definida",
        ),
    ),
)


def get_rule_ids(*event_types: str) -> tuple[int, ...]:
    """Return the IDs of the rules that produce the given event types."""
    return tuple(rule.number for rule in RULES if rule.event_type in event_types)


# Navigation: the label for each rule, the marker preceding a block name, and the fallback
# descriptions used when a message has no block name.
NAVIGATION_LABELS = {
    STEP: "Paso por Bloque",
    JUMP: "Salto a Bloque",
    LOOP: "Bucle Detectado",
    LOG_START: "Inicio de Caso",
    NEW_CASE: "Inicio de Caso",
    FLOW_END: "Fin de Flujo",
    FALLBACK: "Input Inválido (Fallback)",
}
BLOCK_MARKERS = {STEP: "Bloque actual:", JUMP: "ejecución en el bloque"}
NAVIGATION_DESCRIPTIONS = {
    LOOP: "El sistema detuvo la ejecución por seguridad",
    LOG_START: "Apertura de caso/sesión",
    NEW_CASE: "Apertura de caso/sesión",
    FLOW_END: "Cierre normal del procesamiento",
    FALLBACK: "El usuario ingresó una opción no válida",
}
# Substrings that determine the label of a navigation message with no block name.
NAVIGATION_HINTS = {
    LOOP: "ya fue visitado en esta ejecución",
    NEW_CASE: "El caso es nuevo",
}
UNKNOWN_BLOCK = "Desconocido"


class CallForm(NamedTuple):
    """Delimiters for extracting the fields of a logged integration call."""

    name_pattern: str
    name_start: str
    name_end: str
    request: str
    response: str
    response_end: str | None


CALL_FORMS = {
    INVOCATION: CallForm(
        name_pattern=r"integración\s+(.+?)\s+con datos",
        name_start="integración",
        name_end="con datos",
        request="con datos ",
        response=" y respondió ",
        response_end=" en tiempos ",
    ),
    SERVICE_CALL: CallForm(
        name_pattern=r"El servicio =>\s*(.+?)\s+Para los datos",
        name_start="El servicio =>",
        name_end="Para los datos",
        request="Para los datos =>",
        response="Devuelve =>",
        response_end=None,
    ),
}
DURATION_PATTERN = r'"total":\s*(\d+)'
CALL_CAPTION = "Se invocó a la integración "
TOOLTIP_SEPARATOR = " ||| "

# Call outcomes: statuses, error types, and the error type and reason for each numbered check.
OK, FAILED = "OK", "Error"
NO_ERROR = "Sin Error"
INTERNAL_ERROR = "Error Interno Bot"
NO_RESPONSE = "Timeout / Sin Respuesta"
BAD_FORMAT = "Error de Formato"
HTTP_4XX = "Error de Petición (4xx)"
HTTP_5XX = "Error de Servidor (5xx)"
BUSINESS_ERROR = "Error de Lógica/Negocio"
CALL_OUTCOMES = {
    1: (INTERNAL_ERROR, "Nivel de Log marcado como Error"),
    2: (NO_RESPONSE, "La integración no devolvió respuesta (Posible Timeout)"),
    3: (BAD_FORMAT, "La respuesta no es un JSON válido"),
    4: (HTTP_4XX, "HTTP Status "),
    5: (HTTP_5XX, "HTTP Status "),
    6: (BUSINESS_ERROR, "responseCode numérico interno: "),
    7: (BUSINESS_ERROR, "responseCode texto interno: "),
    8: (BUSINESS_ERROR, "Campo 'error' es True"),
    9: (BUSINESS_ERROR, "Mensaje API: "),
    10: (BUSINESS_ERROR, "Campo 'isError' principal es True"),
    11: (BUSINESS_ERROR, "Campo anidado 'data.error.isError' es True"),
    12: (NO_ERROR, ""),
}

# Variables: patterns for the three message formats, variable names that hold dialogue, and speaker labels.
ASSIGNMENT_PATTERN = r"Se estableció el valor de la variable ([^\r\n]+?) al valor obtenido de la expresión ([^\r\n]*)"
ASSIGNMENT_CAPTION = "Se estableció el valor de la variable "
BUTTON_VARIABLE = "opcionSeleccionada"
BUTTON_MARKERS = ("establecer el valor", "a la variable")
TYPED_VARIABLE = "textoLimpio"
TYPED_MARKER = "expresión"
TYPED_CAPTION = "Input de texto libre"
BOT_TEXT_PREFIX, BOT_TEXT_NAME = "texto", "body"
BOT = "Bot"
USER = "Usuario"
USER_BUTTON = "Usuario (Botón)"

# Internal bot variables with no business meaning.
TECHNICAL_VARIABLES = (
    "bodyLength",
    "accessToken",
    "responseCode",
    "httpStatus",
    "url",
    "method",
    "timeout",
    "headers",
    "claveDerivacion",
    "loop",
    "index",
    "counter",
    "i",
    "j",
    "length",
)

# Customer segments.
SEGMENT_VARIABLE = "SegmentacionCliente"
SEGMENT_MARKER = "=>"

# Engine errors: the label for each rule, and the substring that triggers it in a message of any type.
ERROR_LABELS = {
    RULE_ERROR: "SyntaxError (Regla Bot)",
    API_ERROR: "Fallo Crítico API (No conectó)",
    DEAD_END: "Flujo Roto (Sin transición)",
}
ERROR_HINTS = {
    RULE_ERROR: "produjo un error: SyntaxError",
    API_ERROR: "Hubo un error al invocar a la API de integración",
    DEAD_END: "No se continuara la ejecucion del caso",
}
DEAD_END_HINT = "No se continuara la ejecucion"
DEAD_END_DETAIL = "El usuario se quedó estancado porque falta flecha de diseño"

# Categories, used to name both export folders and fact groups, and their export file suffixes.
NAVIGATION_CATEGORY = "1_Navegacion"
INTEGRATION_CATEGORY = "2_Integraciones"
MESSAGE_CATEGORY = "3_Mensajes"
CONTEXT_CATEGORY = "4_Contexto"
ERROR_CATEGORY = "5_Errores_Motor"
EXPORT_SUFFIXES = {
    NAVIGATION_CATEGORY: "nav",
    INTEGRATION_CATEGORY: "int",
    MESSAGE_CATEGORY: "msg",
    CONTEXT_CATEGORY: "ctx",
    ERROR_CATEGORY: "err",
}

# Literal column values used in the fact table.
NO_BLOCK = "Sin Registro de Bloque"
INFO_STATE = "Info"
SYSTEM_BLOCK = "Error de Sistema"
CRITICAL_STATE = "Error Crítico"
INTERNAL_FAILURE = "Fallo interno"
