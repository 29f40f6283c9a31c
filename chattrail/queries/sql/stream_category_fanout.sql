-- needs: full_events
WITH mapped AS (
    SELECT *, CASE
        WHEN event_type = 'navigation' THEN ['1_Navegacion', nav_evento, nav_bloque]
        WHEN event_type = 'integration' THEN ['2_Integraciones', int_nombre, int_tipo_error]
        WHEN var_es_mensaje THEN ['3_Mensajes', var_emisor, var_valor]
        WHEN var_es_contexto THEN ['4_Contexto', var_nombre, var_valor]
        WHEN event_type = 'context' THEN ['4_Contexto', ctx_variable, ctx_valor]
        WHEN event_type = 'engine_error' THEN ['5_Errores_Motor', err_type, err_detalle]
    END AS cell
    FROM full_events
)
SELECT source_file, line_no, cell[1] AS category, dia_real, case_id, cell[2] AS concept, cell[3] AS detail
FROM mapped
WHERE cell IS NOT NULL
