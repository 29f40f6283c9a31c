-- The rows of the raw table, without their time of loading.
-- needs: landed_lines, local_times(parse_records = landed_times)
SELECT message, source_file, pod_name, k8s_image, dia_real AS Dia_Real
FROM landed_lines JOIN local_times_of_landed_times USING (source_file, line_no)
