-- needs: full_events
WITH marked AS (
    SELECT *, ts_utc > lag(ts_utc) OVER (PARTITION BY case_id ORDER BY seq) + INTERVAL 30 MINUTE AS after_pause
    FROM full_events
    WHERE ts_utc IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY case_id ORDER BY seq) AS session_no FROM marked
)
SELECT case_id, min(ts_utc) AS session_start, max(ts_utc) AS session_end, count(*) AS event_count,
       count(*) FILTER (var_emisor LIKE 'Usuario%') AS user_messages, count(*) FILTER (int_status = 'Error') AS failed_calls
FROM numbered
GROUP BY case_id, session_no
