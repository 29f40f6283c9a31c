-- The rows of the one-step stream, without their time of loading.
-- needs: parse_records, local_times
WITH kept AS (
    SELECT source_file, line_no, message, case_id, ts_utc, msg_text, dia_real,
           CASE WHEN contains(msg_text, 'Bloque actual:') THEN 'navigation'
                WHEN contains(msg_text, 'Se invocó a la integración') THEN 'integration' END AS event_type,
           if(event_type = 'navigation',
              trim(regexp_extract(msg_text, 'Bloque actual:\s*([^\r\n]+)\r?\n?$', 1), ' '), NULL) AS nav_bloque
    FROM log_envelopes JOIN parse_records USING (source_file, line_no) JOIN local_times USING (source_file, line_no)
    WHERE event_type IS NOT NULL
)
SELECT *, coalesce(last_value(nullif(nav_bloque, '') IGNORE NULLS) OVER so_far, 'Unknown') AS active_block
FROM kept
WINDOW so_far AS (PARTITION BY case_id ORDER BY ts_utc NULLS FIRST, source_file, line_no)
