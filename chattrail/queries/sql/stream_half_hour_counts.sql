-- needs: full_events
SELECT dia_real, intervalo_30min, event_type, count(*) AS event_count,
       count(*) FILTER (int_status = 'Error') AS failed_calls,
       coalesce(sum(int_duracion_ms), 0)::BIGINT AS call_ms, max(ts_utc) AS last_event_at
FROM full_events
WHERE ts_utc IS NOT NULL
GROUP BY dia_real, intervalo_30min, event_type
