-- needs: classified_texts
WITH marked AS (
    SELECT *,
           nullif(instr(msg_text, 'con datos '), 0) AS sent,
           nullif(instr(msg_text, ' y respondió '), 0) AS answered,
           nullif(instr(msg_text, ' en tiempos '), 0) AS timed,
           nullif(instr(msg_text, 'Para los datos =>'), 0) AS given,
           nullif(instr(msg_text, 'Devuelve =>'), 0) AS returned
    FROM classified_texts
    WHERE rule_no IN (8, 9)
), cut AS (
    SELECT *, CASE
        WHEN sent + answered IS NOT NULL THEN [
            msg_text[sent + length('con datos ') : answered - 1],
            msg_text[answered + length(' y respondió ') : coalesce(timed - 1, length(msg_text))]]
        WHEN given + returned IS NOT NULL THEN [
            msg_text[given + length('Para los datos =>') : returned - 1],
            msg_text[returned + length('Devuelve =>') :]]
        ELSE ['', '']
    END AS pieces
    FROM marked
)
SELECT source_file, line_no, case_id,
       trim(if(rule_no = 8,
               regexp_extract(msg_text, 'integración\s+([^\r\n]+?)\s+con datos', 1),
               regexp_extract(msg_text, 'El servicio =>\s*([^\r\n]+?)\s+Para los datos', 1)), ' ') AS int_nombre,
       trim(pieces[1], E' \t\r\n') AS int_request_raw,
       trim(pieces[2], E' \t\r\n') AS int_response_raw,
       try_cast(regexp_extract(msg_text, '"total":\s*(\d+)', 1) AS BIGINT) AS int_duracion_ms
FROM cut
