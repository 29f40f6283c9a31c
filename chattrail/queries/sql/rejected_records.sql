-- needs: parse_records, classify_events
SELECT source_file, line_no, CASE
    WHEN message IS NULL THEN 'no_message'
    WHEN NOT (json_valid(message) AND regexp_matches(message, '^\s*\{')) THEN 'bad_json'
    WHEN case_id IS NULL THEN 'no_case'
    WHEN msg_text IS NULL THEN 'no_text'
    ELSE 'unclassified'
END AS reason, case_id, message
FROM log_envelopes
LEFT JOIN parse_records USING (source_file, line_no)
ANTI JOIN classify_events USING (source_file, line_no)
