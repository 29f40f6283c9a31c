-- The local day of each line, whether or not it belongs to a case.
-- needs: local_times(parse_records = line_times)
SELECT source_file, line_no, dia_real FROM local_times_of_line_times
