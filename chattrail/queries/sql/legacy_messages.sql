-- needs: legacy_assignments
WITH mapped AS (
    SELECT *, CASE rule_no
        WHEN 10 THEN ['Bot', assigned, name, 'Se estableció el valor de la variable ' || name]
        WHEN 11 THEN [
            'Usuario (Botón)', split_part(split_part(msg_text, 'establecer el valor', 2), 'a la variable', 1),
            'opcionSeleccionada', msg_text]
        ELSE ['Usuario', string_split(msg_text, 'expresión')[-1], 'textoLimpio', 'Input de texto libre']
    END AS cell
    FROM legacy_assignments
    WHERE is_bot_text OR rule_no IN (11, 12)
)
SELECT Timestamp_Original_UTC, Fecha_Real, Dia_Real, Intervalo_30min, CaseId, UserId, MessageId, cell[1] AS Emisor,
       trim(cell[2], E' \t') AS Texto, cell[3] AS Variable_Origen, Origen_Archivo, cell[4] AS Contexto, line_no
FROM mapped
