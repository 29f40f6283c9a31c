-- needs: integration_outages, case_summaries, full_events
WITH exposed AS (
    SELECT o.int_nombre, outage_start, outcome = 'completed' AS completed, EXISTS (
        FROM full_events AS e
        WHERE e.case_id = c.case_id AND e.int_nombre = o.int_nombre AND e.int_status = 'Error'
          AND e.ts_utc >= outage_start AND e.ts_utc < outage_end) AS hit
    FROM integration_outages AS o JOIN case_summaries AS c ON started_at < outage_end AND ended_at >= outage_start
)
SELECT int_nombre, outage_start, count(*) AS open_cases, count(*) FILTER (hit) AS hit_cases,
       count(*) FILTER (completed) AS open_completed, count(*) FILTER (hit AND completed) AS hit_completed
FROM exposed
GROUP BY int_nombre, outage_start
