-- needs: full_events
SELECT case_id,
       arg_max(user_id, seq) AS user_id,
       arg_max(nullif(ctx_valor, ''), seq) AS segment,
       arg_max(named_block, seq) AS last_block,
       min(ts_utc) AS started_at, max(ts_utc) AS ended_at, min(dia_real) AS start_day,
       (epoch_us(max(ts_utc)) - epoch_us(min(ts_utc))) // 1000 AS duration_ms,
       count(*) AS event_count, count(int_status) AS calls, count(*) FILTER (int_status = 'Error') AS failed_calls,
       count(*) FILTER (rule_no = 7) AS fallbacks, count(*) FILTER (event_type = 'engine_error') AS engine_errors,
       CASE WHEN bool_or(rule_no = 6) THEN 'completed' WHEN engine_errors > 0 THEN 'failed' ELSE 'abandoned' END AS outcome
FROM full_events
GROUP BY case_id
