-- needs: classify_events, local_times, navigation_events
SELECT source_file, line_no, case_id, ts_utc, event_type,
       coalesce(last_value(nullif(nav_bloque, '') IGNORE NULLS) OVER so_far, 'Desconocido') AS active_block,
       coalesce(last_value(if(rule_no <= 2, nullif(nav_bloque, ''), NULL) IGNORE NULLS) OVER so_far, 'Desconocido')
           AS named_block
FROM classify_events
JOIN local_times USING (source_file, line_no)
LEFT JOIN navigation_events USING (source_file, line_no, case_id)
WINDOW so_far AS (PARTITION BY case_id ORDER BY ts_utc NULLS FIRST, source_file, line_no ROWS UNBOUNDED PRECEDING)
