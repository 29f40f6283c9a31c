-- needs: judged_calls
SELECT source_file, line_no, int_nombre, check_no, int_status, int_tipo_error FROM judged_calls
