-- The classified records with all of their fields.
-- needs: parse_records, classify_events
SELECT * FROM parse_records JOIN classify_events USING (source_file, line_no, case_id)
