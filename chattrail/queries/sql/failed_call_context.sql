-- needs: full_events, assignments
SELECT source_file, line_no, e.case_id, int_nombre, variable_name,
       arg_max(variable_value, a.seq) AS variable_value, max(a.ts_utc) AS assigned_at
FROM full_events AS e JOIN assignments AS a ON a.case_id = e.case_id AND a.seq < e.seq
WHERE int_status = 'Error'
GROUP BY source_file, line_no, e.case_id, int_nombre, variable_name
