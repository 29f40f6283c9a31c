-- needs: legacy_records, navigation_forms
SELECT Timestamp_Original_UTC, Fecha_Real, Dia_Real, Intervalo_30min, CaseId, UserId, MessageId, label AS Evento,
       coalesce(description, trim(
           string_split(msg_text, if(rule_no = 1, 'Bloque actual:', 'ejecución en el bloque'))[-1], E' \t')) AS Detalle,
       "Level", Origen_Archivo, if(rule_no = 1, 'Bloque actual: ' || Detalle, msg_text) AS Contexto, line_no
FROM legacy_records JOIN navigation_forms ON form = rule_no
