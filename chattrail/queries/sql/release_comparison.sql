-- needs: full_events
WITH images AS (
    SELECT kubernetes.container_image AS k8s_image, min(ts_utc) AS first_seen, count(*) AS event_count,
           count(DISTINCT case_id) AS cases, count(int_status) AS calls,
           count(*) FILTER (int_status = 'Error') AS failed_calls,
           count(*) FILTER (event_type = 'engine_error') AS engine_errors,
           1000 * engine_errors / event_count AS errors_per_1000
    FROM full_events JOIN log_envelopes USING (source_file, line_no)
    WHERE ts_utc IS NOT NULL AND k8s_image IS NOT NULL
    GROUP BY k8s_image
)
SELECT *, lag(k8s_image) OVER releases AS previous_image, lag(errors_per_1000) OVER releases AS previous_errors_per_1000
FROM images
WINDOW releases AS (ORDER BY first_seen, k8s_image)
