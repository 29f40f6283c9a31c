-- needs: variable_events
SELECT trim(regexp_replace(lower(var_valor), '[ \t]+', ' ', 'g'), ' ') AS input_text, count(*) AS occurrences
FROM variable_events
WHERE var_emisor = 'Usuario' AND input_text != ''
GROUP BY input_text
QUALIFY 200 * count(*) >= sum(count(*)) OVER ()
