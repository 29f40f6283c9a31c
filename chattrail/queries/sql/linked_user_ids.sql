-- needs: parse_records
WITH RECURSIVE seen AS (
    SELECT DISTINCT case_id, user_id FROM parse_records WHERE user_id != '' AND case_id NOT IN ('', '0', 'false')
), linked (user_id, other) AS (
    SELECT user_id, user_id FROM seen
    UNION
    SELECT linked.user_id, far.user_id
    FROM linked JOIN seen AS near ON near.user_id = other JOIN seen AS far ON far.case_id = near.case_id
)
SELECT linked.user_id, min(other) AS group_id, count(DISTINCT other) AS group_size, count(DISTINCT case_id) AS group_cases
FROM linked JOIN seen ON seen.user_id = other
GROUP BY linked.user_id
