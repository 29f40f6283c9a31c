-- The time text of each landed line, whether or not it belongs to a case.
-- needs: landed_lines
SELECT source_file, line_no, if(json_valid(message), message, NULL) ->> '$.time' AS time_text FROM landed_lines
