-- needs: block_visits, block_transitions
WITH RECURSIVE common AS (
    SELECT * FROM block_transitions QUALIFY 20 * transitions >= sum(transitions) OVER (PARTITION BY from_block)
), routes (origin, goal) AS (
    SELECT block, block FROM block_visits
    UNION
    SELECT origin, to_block FROM routes JOIN common ON from_block = goal
)
SELECT there.origin AS block, min(there.goal) AS group_name, count(*) AS group_size, count(*) > 1 AS in_cycle
FROM routes AS there JOIN routes AS back ON back.origin = there.goal AND back.goal = there.origin
GROUP BY there.origin
