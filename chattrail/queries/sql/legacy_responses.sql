-- The name, request and response of each call in the text logs.
-- needs: legacy_records
WITH marked AS (
    SELECT *,
           if(rule_no = 8, ['integración', 'con datos', 'con datos ', ' y respondió '],
                           ['El servicio =>', 'Para los datos', 'Para los datos =>', 'Devuelve =>']) AS marker,
           nullif(instr(msg_text, marker[3]), 0) AS sent,
           nullif(instr(msg_text, marker[4]), 0) AS answered,
           if(rule_no = 8, nullif(instr(msg_text, ' en tiempos '), 0), NULL) AS timed
    FROM legacy_records
    WHERE rule_no IN (8, 9)
)
SELECT *, "Level" AS log_level,
       trim(split_part(split_part(msg_text, marker[1], 2), marker[2], 1), E' \t') AS name,
       coalesce(trim(msg_text[sent + length(marker[3]) : answered - 1], E' \t'), '') AS request,
       if(answered IS NULL OR (rule_no = 9 AND sent IS NULL), '',
          trim(msg_text[answered + length(marker[4]) : coalesce(timed - 1, length(msg_text))], E' \t')) AS response
FROM marked
