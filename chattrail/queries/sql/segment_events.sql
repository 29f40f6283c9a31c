-- needs: classified_texts
SELECT source_file, line_no, case_id, 'SegmentacionCliente' AS ctx_variable,
       trim(regexp_extract(msg_text, '=>\s*([^\r\n]+)\r?\n?$', 1), ' ') AS ctx_valor
FROM classified_texts
WHERE event_type = 'context'
