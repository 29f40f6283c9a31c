-- Texts typed at the main menu, with the block that their case's next navigation event names.
-- needs: full_events
SELECT typed.source_file, typed.line_no, typed.ts_utc, typed.var_valor AS input_text, move.nav_bloque AS actual_block
FROM full_events AS typed
ASOF JOIN (FROM full_events WHERE event_type = 'navigation') AS move
    ON move.case_id = typed.case_id AND move.seq > typed.seq
WHERE typed.var_emisor = 'Usuario' AND typed.var_valor != '' AND typed.ts_utc IS NOT NULL
  AND typed.named_block = 'Menú principal' AND move.rule_no <= 2 AND move.nav_bloque != ''
