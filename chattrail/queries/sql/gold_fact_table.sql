-- needs: full_events
WITH mapped AS (
    SELECT *, CASE event_type
        WHEN 'navigation' THEN ['1_Navegacion', nav_bloque, nav_evento, nav_bloque, log_level, msg_text]
        WHEN 'integration' THEN [
            '2_Integraciones', active_block, int_nombre, coalesce(int_duracion_ms, 0) || ' ms', int_status,
            'Se invocó a la integración ' || int_nombre]
        WHEN 'variable' THEN ['4_Contexto', 'Sin Registro de Bloque', var_nombre, var_valor, 'Info', msg_text]
        WHEN 'context' THEN ['4_Contexto', 'Sin Registro de Bloque', ctx_variable, ctx_valor, 'Info', msg_text]
        ELSE ['5_Errores_Motor', 'Error de Sistema', err_type, err_detalle, 'Error Crítico', 'Fallo interno']
    END AS cell
    FROM full_events
    WHERE event_type != 'variable' OR var_es_contexto
)
SELECT cell[1] AS TABLA, ts_text AS "Timestamp", fecha_real AS Fecha_Para_Relacion, fecha_real AS Fecha_Visual,
       case_id AS CaseId, user_id AS UserId, message_id AS MessageId,
       cell[2] AS Bloque, cell[3] AS Concepto, cell[4] AS Valor_Detalle, cell[5] AS Estado,
       intervalo_30min AS Intervalo, cell[6] AS Contexto,
       int_request_raw AS Request, int_response_raw AS Response,
       int_request_raw AS Request_Tooltip, int_response_raw AS Response_Tooltip,
       int_motivo_error AS Motivo_Error, int_tipo_error AS Tipo_Error, dia_real
FROM mapped
