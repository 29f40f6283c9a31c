-- The log level and response of each call.
-- needs: integration_calls, parse_records
SELECT source_file, line_no, case_id, int_nombre, log_level, int_response_raw AS response
FROM integration_calls JOIN parse_records USING (source_file, line_no, case_id)
