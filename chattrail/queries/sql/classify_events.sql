-- needs: parse_records, message_forms
SELECT source_file, line_no, case_id, min(rule_no) AS rule_no, arg_min(event_type, rule_no) AS event_type
FROM parse_records JOIN message_forms ON contains(msg_text, needle) AND contains(msg_text, second_needle)
GROUP BY source_file, line_no, case_id
