-- needs: case_summaries
WITH days AS (
    SELECT start_day, segment, count(*) AS cases, count(*) FILTER (outcome = 'completed') AS completed,
           count(*) FILTER (outcome = 'failed') AS failed, count(*) FILTER (outcome = 'abandoned') AS abandoned
    FROM case_summaries
    WHERE start_day IS NOT NULL
    GROUP BY start_day, segment
)
SELECT *, completed / cases AS completion_rate, sum(completed) OVER past / sum(cases) OVER past AS completion_rate_7d
FROM days
WINDOW past AS (PARTITION BY segment ORDER BY start_day::DATE RANGE INTERVAL 6 DAY PRECEDING)
