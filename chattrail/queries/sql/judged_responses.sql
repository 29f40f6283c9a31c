-- The verdict on every pair of log level and response in `responses`.
WITH parsed AS (
    SELECT DISTINCT log_level, response, CASE WHEN json_valid(response) THEN response END AS body FROM responses
), signals AS (
    SELECT *,
           body ->> '$.httpStatus' AS http,
           CASE WHEN json_type(body, '$.httpStatus') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match(http, '\s*[+-]?\d+\s*') THEN trunc(try_cast(http AS DOUBLE))::HUGEINT END AS status,
           body ->> '$.responseCode' AS code,
           json_type(body, '$.responseCode') AS code_type,
           body ->> '$.error' AS complaint,
           json_type(body, '$.error') AS complaint_type
    FROM parsed
), checked AS (
    SELECT *, CASE
        WHEN lower(log_level) = 'error' THEN 1
        WHEN response IN ('', 'null') THEN 2
        WHEN body IS NULL THEN 3
        WHEN status BETWEEN 400 AND 499 THEN 4
        WHEN status > 499 THEN 5
        WHEN code_type = 'BOOLEAN' OR (code_type LIKE '%BIGINT' AND code NOT LIKE '2__') THEN 6
        WHEN code_type = 'VARCHAR' AND upper(code) NOT IN ('OK', '200') THEN 7
        WHEN lower(complaint) = 'true' THEN 8
        WHEN complaint_type = 'VARCHAR' AND lower(complaint) NOT IN ('', 'null', 'false') THEN 9
        WHEN json_extract(body, '$.isError')::VARCHAR = 'true' THEN 10
        WHEN json_extract(body, '$.data.error.isError')::VARCHAR = 'true' THEN 11
        ELSE 12
    END AS check_no
    FROM signals
)
SELECT log_level, response, check_no,
       if(check_no = 12, 'OK', 'Error') AS int_status,
       CASE check_no
           WHEN 1 THEN 'Error Interno Bot'
           WHEN 2 THEN 'Timeout / Sin Respuesta'
           WHEN 3 THEN 'Error de Formato'
           WHEN 4 THEN 'Error de Petición (4xx)'
           WHEN 5 THEN 'Error de Servidor (5xx)'
           WHEN 12 THEN 'Sin Error'
           ELSE 'Error de Lógica/Negocio'
       END AS int_tipo_error,
       CASE check_no
           WHEN 1 THEN 'Nivel de Log marcado como Error'
           WHEN 2 THEN 'La integración no devolvió respuesta (Posible Timeout)'
           WHEN 3 THEN 'La respuesta no es un JSON válido'
           WHEN 4 THEN 'HTTP Status ' || status
           WHEN 5 THEN 'HTTP Status ' || status
           WHEN 6 THEN 'responseCode numérico interno: ' || upper(code[1]) || code[2:]
           WHEN 7 THEN 'responseCode texto interno: ' || code
           WHEN 8 THEN 'Campo ''error'' es True'
           WHEN 9 THEN 'Mensaje API: ' || complaint
           WHEN 10 THEN 'Campo ''isError'' principal es True'
           WHEN 11 THEN 'Campo anidado ''data.error.isError'' es True'
           ELSE ''
       END AS int_motivo_error
FROM checked
