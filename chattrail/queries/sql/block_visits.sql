-- needs: full_events
WITH entries AS (
    SELECT case_id, seq, nav_bloque AS block, ts_utc AS entered_at
    FROM full_events
    WHERE rule_no <= 2 AND nav_bloque != '' AND ts_utc IS NOT NULL
    QUALIFY lag(nav_bloque) OVER (PARTITION BY case_id ORDER BY seq) IS DISTINCT FROM nav_bloque
)
SELECT case_id, row_number() OVER walk AS visit_no, block, entered_at, lead(block) OVER walk AS next_block,
       (epoch_us(lead(entered_at) OVER walk) - epoch_us(entered_at)) // 1000 AS dwell_ms
FROM entries
WINDOW walk AS (PARTITION BY case_id ORDER BY seq)
