-- needs: full_events
WITH marked AS (
    SELECT *, coalesce(ts_utc > lag(ts_utc) OVER (PARTITION BY case_id ORDER BY seq) + INTERVAL 24 HOUR, true)
        AS fresh_start
    FROM full_events
    WHERE ts_utc IS NOT NULL
), lives AS (
    SELECT *, count(*) FILTER (fresh_start) OVER (PARTITION BY case_id ORDER BY seq) AS life FROM marked
)
SELECT source_file, line_no, case_id, ts_utc, fresh_start,
       coalesce(last_value(nullif(nav_bloque, '') IGNORE NULLS) OVER so_far, 'Desconocido') AS active_block
FROM lives
WINDOW so_far AS (PARTITION BY case_id, life ORDER BY seq)
