-- needs: full_events, case_summaries
WITH troubles AS (
    SELECT named_block AS block, count(DISTINCT case_id) AS cases,
           count(*) FILTER (rule_no = 7) AS fallbacks, count(*) FILTER (rule_no = 3) AS loops,
           count(*) FILTER (rule_no = 14) AS rule_errors, count(*) FILTER (rule_no = 15) AS api_errors,
           count(*) FILTER (rule_no = 16) AS dead_ends,
           (SELECT count(*) FROM case_summaries WHERE outcome = 'abandoned' AND last_block = named_block) AS drop_offs
    FROM full_events
    GROUP BY named_block
)
SELECT *, drop_offs / cases AS drop_off_rate FROM troubles
