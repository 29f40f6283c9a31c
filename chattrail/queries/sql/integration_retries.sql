-- needs: full_events
WITH calls AS (
    SELECT * FROM full_events
    WHERE event_type = 'integration' AND ts_utc IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY case_id, ts_utc, msg_text)
), marked AS (
    SELECT *, lag(int_status) OVER alike = 'Error' AND ts_utc <= lag(ts_utc) OVER alike + INTERVAL 60 SECOND AS is_retry
    FROM calls
    WINDOW alike AS (PARTITION BY case_id, int_nombre, int_request_raw ORDER BY seq)
), chained AS (
    SELECT *, count_if(is_retry IS NOT TRUE) OVER (PARTITION BY case_id, int_nombre, int_request_raw ORDER BY seq) AS run
    FROM marked
)
SELECT arg_min(source_file, seq) AS source_file, arg_min(line_no, seq) AS line_no, case_id, int_nombre,
       count(*) AS attempts, min(ts_utc) AS first_at, max(ts_utc) AS last_at, arg_max(int_status, seq) = 'OK' AS recovered
FROM chained
GROUP BY case_id, int_nombre, int_request_raw, run
HAVING attempts > 1
