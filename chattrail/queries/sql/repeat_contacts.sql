-- needs: case_summaries
SELECT case_id, user_id, started_at, lag(case_id) OVER own AS previous_case_id,
       lag(outcome) OVER own AS previous_outcome, lag(last_block) OVER own AS previous_last_block,
       floor((epoch_us(started_at) - epoch_us(lag(ended_at) OVER own)) / 1000)::BIGINT AS gap_ms
FROM case_summaries
WHERE user_id != '' AND started_at IS NOT NULL
WINDOW own AS (PARTITION BY user_id ORDER BY started_at, case_id)
QUALIFY started_at <= lag(ended_at) OVER own + INTERVAL 24 HOUR
