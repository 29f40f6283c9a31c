-- Each fallback with the last thing that the user said before it in the same turn.
-- needs: full_events
WITH turns AS (
    SELECT * FROM full_events WHERE ts_utc IS NOT NULL AND message_id IS NOT NULL
)
SELECT f.case_id, f.named_block AS block, trim(regexp_replace(lower(u.var_valor), '[ \t]+', ' ', 'g'), ' ') AS input_text
FROM (FROM turns WHERE rule_no = 7) AS f
ASOF JOIN (FROM turns WHERE var_emisor LIKE 'Usuario%') AS u USING (case_id, message_id, seq)
