-- needs: assignments
WITH marked AS (
    SELECT *, lag(variable_value) OVER (PARTITION BY case_id, variable_name ORDER BY seq) AS before FROM assignments
), numbered AS (
    SELECT *, count_if(before IS DISTINCT FROM variable_value)
        OVER (PARTITION BY case_id, variable_name ORDER BY seq)::BIGINT AS version_no
    FROM marked
)
SELECT case_id, variable_name, version_no, variable_value, min(ts_utc) AS valid_from,
       lead(min(ts_utc)) OVER (PARTITION BY case_id, variable_name ORDER BY version_no) AS valid_to,
       count(*) AS assignments, valid_to IS NULL AS is_current
FROM numbered
GROUP BY case_id, variable_name, version_no, variable_value
