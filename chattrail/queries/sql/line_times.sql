-- The time text of each line, whether or not it belongs to a case.
SELECT source_file, line_no, if(json_valid(message), message, NULL) ->> '$.time' AS time_text FROM log_envelopes
