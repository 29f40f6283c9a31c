-- needs: block_visits, case_summaries
WITH seen AS (
    SELECT DISTINCT case_id, block, engine_errors > 0 AS errs FROM block_visits JOIN case_summaries USING (case_id)
), overall AS (
    SELECT count(DISTINCT case_id) AS total, count(DISTINCT case_id) FILTER (errs) AS erring FROM seen
), common AS (
    SELECT * FROM seen QUALIFY 50 * count(*) OVER (PARTITION BY block) >= (SELECT total FROM overall)
), combinations (block_1, block_2, block_3, errs) AS (
    SELECT block, NULL, NULL, errs FROM common
    UNION ALL
    SELECT a.block, b.block, NULL, a.errs FROM common AS a JOIN common AS b USING (case_id) WHERE a.block < b.block
    UNION ALL
    SELECT a.block, b.block, c.block, a.errs
    FROM common AS a JOIN common AS b USING (case_id) JOIN common AS c USING (case_id)
    WHERE a.block < b.block AND b.block < c.block
)
SELECT block_1, block_2, block_3, count(*) AS cases, count(*) FILTER (errs) AS error_cases,
       error_cases / cases / (SELECT nullif(erring, 0) / total FROM overall) AS lift
FROM combinations
GROUP BY block_1, block_2, block_3
HAVING 50 * cases >= (SELECT total FROM overall)
