-- needs: legacy_records
SELECT Timestamp_Original_UTC, Fecha_Real, Dia_Real, Intervalo_30min, CaseId, UserId, MessageId,
       ['SyntaxError (Regla Bot)', 'Fallo Crítico API (No conectó)', 'Flujo Roto (Sin transición)'][rule_no - 13]
           AS Error_Type,
       if(rule_no = 16, 'El usuario se quedó estancado porque falta flecha de diseño', msg_text) AS Detalle,
       Origen_Archivo, line_no
FROM legacy_records
WHERE rule_no >= 14
