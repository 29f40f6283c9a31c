-- needs: local_times
WITH lags AS (
    SELECT make_timestamp(epoch_us(landed_at))::DATE AS landed_day, kubernetes.pod_name, source_file,
           (epoch_us(landed_at) - epoch_us(ts_utc)) / 1e6 AS seconds
    FROM log_envelopes JOIN local_times USING (source_file, line_no)
    WHERE ts_utc IS NOT NULL
)
SELECT landed_day, pod_name, count(*) AS records, count(DISTINCT source_file) AS files,
       count(*) FILTER (seconds > 7200) AS late_records,
       floor(list(seconds ORDER BY seconds)[(count(*) + 1) // 2])::BIGINT AS median_lag_s,
       floor(max(seconds))::BIGINT AS max_lag_s
FROM lags
GROUP BY landed_day, pod_name
