-- The records of the text logs in the shape of shipped lines.
-- needs: reassemble_records
SELECT file_name AS source_file, line_no, record_text AS message FROM reassemble_records
