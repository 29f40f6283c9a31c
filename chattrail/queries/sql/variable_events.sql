-- needs: classified_texts, technical_variables
WITH matched AS (
    SELECT *, regexp_extract(
        msg_text, 'Se estableció el valor de la variable ([^\r\n]+?) al valor obtenido de la expresión ([^\r\n]*)',
        ['name', 'value']) AS part
    FROM classified_texts
    WHERE event_type = 'variable'
), named AS (
    SELECT *, trim(part.name, E' \t') AS name, CASE
        WHEN contains(msg_text, 'opcionSeleccionada') THEN [
            'opcionSeleccionada',
            trim(regexp_extract(msg_text, 'establecer el valor\s+([^\r\n]+?)\s+a la variable', 1), ' '),
            'Usuario (Botón)']
        WHEN contains(msg_text, 'textoLimpio') THEN [
            'textoLimpio', trim(regexp_extract(msg_text, 'expresión\s*([^\r\n]+)\r?\n?$', 1), ' '), 'Usuario']
        WHEN part.name != '' THEN [
            name, trim(part.value, E' \t'), if(name LIKE 'texto%' OR name = 'body', 'Bot', NULL)]
    END AS fields
    FROM matched
)
SELECT source_file, line_no, case_id, fields[1] AS var_nombre, fields[2] AS var_valor, fields[3] AS var_emisor,
       fields[3] IS NOT NULL AS var_es_mensaje,
       coalesce(fields[3] IS NULL AND fields[1] NOT IN (FROM technical_variables), false) AS var_es_contexto
FROM named
