-- needs: full_events
WITH turns AS (
    SELECT * FROM full_events
    WHERE ts_utc IS NOT NULL AND message_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY case_id, message_id, ts_utc, msg_text)
), asked AS (
    SELECT *, min(seq) FILTER (var_emisor LIKE 'Usuario%') OVER (PARTITION BY case_id, message_id) AS ask FROM turns
), answered AS (
    SELECT *, min(seq) FILTER (var_emisor = 'Bot' AND seq > ask) OVER (PARTITION BY case_id, message_id) AS reply
    FROM asked
    WHERE ask IS NOT NULL
)
SELECT case_id, message_id, min(ts_utc) FILTER (seq = ask) AS asked_at, min(ts_utc) FILTER (seq = reply) AS replied_at,
       (epoch_us(replied_at) - epoch_us(asked_at)) // 1000 AS wait_ms,
       sum((event_type = 'integration')::INT) FILTER (seq BETWEEN ask AND reply)::BIGINT AS calls,
       sum(coalesce(int_duracion_ms, 0)) FILTER (seq BETWEEN ask AND reply)::BIGINT AS call_ms
FROM answered
GROUP BY case_id, message_id
