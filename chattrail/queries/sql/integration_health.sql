-- needs: full_events
WITH days AS (
    SELECT dia_real, int_nombre, count(*) AS calls, count(*) FILTER (int_status = 'Error') AS failed_calls,
           count(int_duracion_ms) AS n, avg(int_duracion_ms) AS mean_ms,
           list(int_duracion_ms ORDER BY int_duracion_ms) FILTER (int_duracion_ms IS NOT NULL) AS ms
    FROM full_events
    WHERE event_type = 'integration'
    GROUP BY dia_real, int_nombre
)
SELECT dia_real, int_nombre, calls, failed_calls, failed_calls / calls AS error_rate, n AS measured_calls, mean_ms,
       ms[(50 * n + 99) // 100] AS p50_ms, ms[(95 * n + 99) // 100] AS p95_ms, ms[(99 * n + 99) // 100] AS p99_ms,
       ms[n] AS max_ms
FROM days
