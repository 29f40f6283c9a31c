-- The forms of message in order of precedence, with the one or two texts that each contains.
SELECT * FROM (VALUES
    (1, 'navigation', 'Bloque actual:', ''),
    (2, 'navigation', 'Se continuará la ejecución en el bloque', ''),
    (3, 'navigation', 'ya fue visitado en esta ejecución', 'Se detiene la ejecución'),
    (4, 'navigation', 'Inicio logueo de nuevo caso', ''),
    (5, 'navigation', 'El caso es nuevo, iniciamos', ''),
    (6, 'navigation', 'Terminó el procesamiento del flujo', ''),
    (7, 'navigation', 'No se encontro ninguna opcion del menu que coincida', ''),
    (8, 'integration', 'Se invocó a la integración', ''),
    (9, 'integration', 'El servicio =>', ''),
    (10, 'variable', 'Se estableció el valor de la variable', ''),
    (11, 'variable', 'hay que establecer el valor', 'opcionSeleccionada'),
    (12, 'variable', 'textoLimpio', 'Se estableció'),
    (13, 'context', 'Segmentación de la cuenta', ''),
    (14, 'engine_error', 'produjo un error: SyntaxError', ''),
    (15, 'engine_error', 'Hubo un error al invocar a la API de integración', ''),
    (16, 'engine_error', 'No se continuara la ejecucion del caso porque no hay una transicion definida', '')
) AS forms (rule_no, event_type, needle, second_needle)
