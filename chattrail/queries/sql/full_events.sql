-- Every event with all of its fields, its blocks, and `seq`, its place in its case.
-- needs: classified_texts, local_times, active_block, error_mentions, navigation_events, integration_calls
-- needs: judged_calls, variable_events, segment_events, engine_errors
SELECT * REPLACE (coalesce(var_es_mensaje, false) AS var_es_mensaje, coalesce(var_es_contexto, false) AS var_es_contexto),
       int_request_raw AS int_request_legible,
       int_response_raw AS int_response_legible,
       row_number() OVER (PARTITION BY case_id ORDER BY ts_utc NULLS FIRST, source_file, line_no) AS seq
FROM classified_texts
JOIN local_times USING (source_file, line_no)
JOIN (SELECT source_file, line_no, active_block, named_block FROM active_block) USING (source_file, line_no)
JOIN error_mentions USING (source_file, line_no)
LEFT JOIN navigation_events USING (source_file, line_no, case_id)
LEFT JOIN integration_calls USING (source_file, line_no, case_id)
LEFT JOIN judged_calls USING (source_file, line_no, case_id, int_nombre)
LEFT JOIN variable_events USING (source_file, line_no, case_id)
LEFT JOIN segment_events USING (source_file, line_no, case_id)
LEFT JOIN (SELECT source_file, line_no, err_detalle FROM engine_errors) USING (source_file, line_no)
