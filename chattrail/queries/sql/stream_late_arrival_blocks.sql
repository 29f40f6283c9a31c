-- needs: full_events
SELECT source_file, line_no, case_id, make_timestamp(epoch_us(landed_at))::DATE AS delivery_day, ts_utc,
       coalesce(last_value(nullif(nav_bloque, '') IGNORE NULLS) OVER arrived, 'Desconocido') AS active_block
FROM full_events JOIN log_envelopes USING (source_file, line_no)
WINDOW arrived AS (PARTITION BY case_id ORDER BY delivery_day, seq)
