-- The integration category of the text logs, without its two tooltip columns.
-- needs: legacy_responses, legacy_navigation, judged_responses(responses = legacy_responses)
WITH moves AS (
    SELECT Origen_Archivo, CaseId, line_no, Detalle
    FROM legacy_navigation
    WHERE Evento IN ('Paso por Bloque', 'Salto a Bloque')
), placed AS (
    SELECT * FROM legacy_responses ASOF LEFT JOIN moves USING (Origen_Archivo, CaseId, line_no)
)
SELECT Timestamp_Original_UTC, Fecha_Real, Dia_Real, Intervalo_30min, CaseId, UserId, MessageId,
       coalesce(Detalle, 'Desconocido') AS Bloque, name AS Integracion,
       try_cast(regexp_extract(msg_text, '"total":\s*(\d+)', 1) AS BIGINT) AS Duracion_ms,
       int_status AS Status, int_tipo_error AS Tipo_Error, int_motivo_error AS Motivo_Error,
       request AS Request_Raw, placed.response AS Response_Raw, Origen_Archivo,
       'Se invocó a la integración ' || name AS Contexto, line_no
FROM placed JOIN judged_responses_of_legacy_responses AS judged
    ON placed.response = judged.response AND placed.log_level IS NOT DISTINCT FROM judged.log_level
