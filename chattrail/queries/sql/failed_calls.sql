-- needs: judged_calls
SELECT source_file, line_no, case_id, int_nombre, int_tipo_error, int_motivo_error
FROM judged_calls
WHERE int_status = 'Error'
