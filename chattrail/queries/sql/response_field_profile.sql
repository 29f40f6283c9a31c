-- needs: full_events
WITH RECURSIVE members AS (
    SELECT source_file, line_no, int_nombre, dia_real, NULL::VARCHAR AS field_path,
           if(json_valid(int_response_raw), int_response_raw, NULL)::JSON AS member
    FROM full_events
    WHERE event_type = 'integration'
    UNION ALL
    SELECT source_file, line_no, int_nombre, dia_real, concat_ws('.', field_path, name),
           json_extract(member, '/' || replace(replace(name, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(member)) AS name FROM members WHERE json_type(member) = 'OBJECT')
)
SELECT int_nombre, field_path,
       CASE WHEN json_type(member) = 'VARCHAR' THEN 'string'
            WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(member)) END AS json_type,
       count(DISTINCT (source_file, line_no)) AS calls, min(dia_real) AS first_day, max(dia_real) AS last_day
FROM members
WHERE field_path IS NOT NULL
GROUP BY ALL
