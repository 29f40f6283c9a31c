-- Each call with its full verdict.
-- needs: logged_responses, judged_responses(responses = logged_responses)
SELECT source_file, line_no, case_id, int_nombre, check_no, int_status, int_tipo_error, int_motivo_error
FROM logged_responses AS logged JOIN judged_responses_of_logged_responses AS judged
    ON logged.response = judged.response AND logged.log_level IS NOT DISTINCT FROM judged.log_level
