-- needs: case_summaries
SELECT case_id, start_day, outcome,
       row_number() OVER (PARTITION BY start_day, outcome ORDER BY sha256(case_id))::INT AS pick_no,
       count(*) OVER (PARTITION BY start_day, outcome) AS stratum_cases,
       stratum_cases / least(stratum_cases, 10) AS weight, event_count
FROM case_summaries
QUALIFY pick_no <= 10
