-- needs: block_visits
SELECT block AS from_block, next_block AS to_block, count(*) AS transitions, count(DISTINCT case_id) AS cases,
       count(*) / sum(count(*)) OVER (PARTITION BY block) AS share,
       list_sort(list(dwell_ms))[(count(*) + 1) // 2] AS median_dwell_ms
FROM block_visits
WHERE next_block IS NOT NULL
GROUP BY block, next_block
