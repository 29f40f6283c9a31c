-- needs: full_events
WITH windowed AS (
    SELECT int_nombre, int_status, time_bucket(INTERVAL 10 MINUTE, ts_utc) - to_minutes(unnest([0, 10, 20])) AS window_start
    FROM full_events JOIN log_envelopes USING (source_file, line_no)
    WHERE event_type = 'integration' AND epoch_us(landed_at) <= epoch_us(ts_utc + INTERVAL 2 HOUR)
)
SELECT int_nombre, window_start, window_start + INTERVAL 30 MINUTE AS window_end, count(*) AS calls,
       count(*) FILTER (int_status = 'Error') AS failed_calls, failed_calls / calls AS error_rate
FROM windowed
GROUP BY int_nombre, window_start
HAVING calls >= 5 AND 2 * failed_calls >= calls
