-- needs: full_events
WITH messages AS (
    SELECT * FROM full_events
    WHERE var_es_mensaje
    QUALIFY seq = min(seq) OVER (PARTITION BY case_id, ts_utc, message_id, msg_text)
)
SELECT case_id, row_number() OVER talk AS seq_no, count(*) FILTER (var_emisor != 'Bot') OVER talk AS turn_no,
       ts_utc, var_emisor AS sender, var_valor AS said, named_block AS block
FROM messages
WINDOW talk AS (PARTITION BY case_id ORDER BY seq)
