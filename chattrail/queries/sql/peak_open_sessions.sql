-- The count can rise only when a session opens or a day begins, so only those instants are tried.
-- needs: stream_case_sessions
WITH days AS (
    SELECT session_start, session_end, unnest(generate_series(
        date_trunc('day', session_start - INTERVAL 5 HOUR), session_end - INTERVAL 5 HOUR, INTERVAL 1 DAY)) AS midnight
    FROM stream_case_sessions
), instants AS (
    SELECT midnight, greatest(session_start, midnight + INTERVAL 5 HOUR) AS instant, count(*) AS opened
    FROM days
    GROUP BY ALL
), levels AS (
    SELECT midnight, instant, opened, count(*) AS open
    FROM instants JOIN stream_case_sessions ON instant BETWEEN session_start AND session_end
    GROUP BY ALL
)
SELECT strftime(midnight, '%Y-%m-%d') AS dia_real, sum(opened)::BIGINT AS sessions, max(open) AS peak_open,
       first(instant ORDER BY open DESC, instant) AS peak_at
FROM levels
GROUP BY midnight
