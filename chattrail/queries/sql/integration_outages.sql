-- needs: full_events
WITH bad AS (
    SELECT int_nombre, time_bucket(INTERVAL 30 MINUTE, ts_utc) AS slot,
           count(*) AS made, count(*) FILTER (int_status = 'Error') AS failed
    FROM full_events
    WHERE event_type = 'integration' AND ts_utc IS NOT NULL
    GROUP BY int_nombre, slot
    HAVING made >= 5 AND 2 * failed >= made
), marked AS (
    SELECT *, lag(slot) OVER (PARTITION BY int_nombre ORDER BY slot) IS DISTINCT FROM slot - INTERVAL 30 MINUTE AS begins
    FROM bad
), runs AS (
    SELECT *, count_if(begins) OVER (PARTITION BY int_nombre ORDER BY slot) AS run FROM marked
)
SELECT int_nombre, min(slot) AS outage_start, max(slot) + INTERVAL 30 MINUTE AS outage_end,
       sum(made)::BIGINT AS calls, sum(failed)::BIGINT AS failed_calls
FROM runs
GROUP BY int_nombre, run
