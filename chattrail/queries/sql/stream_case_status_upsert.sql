-- needs: case_summaries
SELECT case_id, event_count, failed_calls, started_at, ended_at, last_block, outcome FROM case_summaries
