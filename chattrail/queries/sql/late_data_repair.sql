-- needs: full_events
WITH timed AS (
    SELECT *, coalesce(epoch_us(landed_at) > epoch_us(ts_utc + INTERVAL 2 HOUR), false) AS is_late
    FROM full_events JOIN log_envelopes USING (source_file, line_no)
), first_load AS (
    SELECT source_file, line_no, coalesce(
        last_value(nullif(nav_bloque, '') IGNORE NULLS) OVER (PARTITION BY case_id ORDER BY seq), 'Desconocido') AS old_block
    FROM timed
    WHERE NOT is_late
)
SELECT source_file, line_no, case_id, dia_real, if(is_late, 'insert', 'update') AS change,
       old_block, active_block AS new_block
FROM timed LEFT JOIN first_load USING (source_file, line_no)
WHERE is_late OR old_block != active_block
