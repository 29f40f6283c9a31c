-- needs: legacy_assignments, technical_variables
SELECT Timestamp_Original_UTC, Fecha_Real, Dia_Real, Intervalo_30min, CaseId, UserId, MessageId,
       coalesce(name, 'SegmentacionCliente') AS "Variable",
       if(rule_no = 10, assigned, trim(string_split(msg_text, '=>')[-1], E' \t')) AS Valor,
       Origen_Archivo, coalesce('Se estableció el valor de la variable ' || name, msg_text) AS Contexto, line_no
FROM legacy_assignments
WHERE rule_no = 13 OR (NOT is_bot_text AND name NOT IN (FROM technical_variables))
