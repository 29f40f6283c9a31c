-- needs: block_visits, case_summaries
WITH paths AS (
    SELECT case_id, block AS block_1, lead(block, 1) OVER walk AS block_2,
           lead(block, 2) OVER walk AS block_3, lead(block, 3) OVER walk AS block_4
    FROM block_visits
    WINDOW walk AS (PARTITION BY case_id ORDER BY visit_no)
    QUALIFY block_4 IS NOT NULL
), totals AS (
    SELECT block_1, block_2, block_3, block_4, count(*) AS occurrences, count(DISTINCT case_id) AS cases,
           count(DISTINCT case_id) FILTER (outcome = 'completed') AS completed_cases
    FROM paths JOIN case_summaries USING (case_id)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY cases DESC, occurrences DESC, block_1, block_2, block_3, block_4)::INT AS place, *
FROM totals
QUALIFY place <= 50
