-- The text logs' records, with the name and value of those that are assignments.
-- needs: legacy_records
WITH matched AS (
    SELECT *, regexp_extract(
        msg_text, 'Se estableció el valor de la variable (.+?) al valor obtenido de la expresión (.*)',
        ['name', 'value']) AS part
    FROM legacy_records
)
SELECT *, if(rule_no = 10 AND part.name != '', trim(part.name, E' \t'), NULL) AS name,
       trim(part.value, E' \t') AS assigned,
       name LIKE 'texto%' OR name = 'body' AS is_bot_text
FROM matched
