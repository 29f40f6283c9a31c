-- needs: full_events
SELECT c.source_file AS call_file, c.line_no AS call_line, e.source_file AS error_file, e.line_no AS error_line,
       c.case_id, c.int_nombre, e.err_type, (epoch_us(e.ts_utc) - epoch_us(c.ts_utc)) // 1000 AS delay_ms
FROM (FROM full_events WHERE int_status = 'Error' AND ts_utc IS NOT NULL) AS c
LEFT JOIN (FROM full_events WHERE event_type = 'engine_error') AS e
    ON e.case_id = c.case_id AND e.ts_utc BETWEEN c.ts_utc AND c.ts_utc + INTERVAL 60 SECOND
