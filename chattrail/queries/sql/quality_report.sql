-- needs: parse_records, classify_events, gold_fact_table
WITH counts (layer, rule_name, action, rows_checked, rows_passed) AS (
    SELECT 'bronze', 'valid_message', 'warn', count(*), count(message) FROM log_envelopes
    UNION ALL SELECT 'bronze', 'has_source_file', 'warn', count(*), count(source_file) FROM log_envelopes
    UNION ALL SELECT 'silver', 'has_case_id', 'drop', count(*), (SELECT count(*) FROM parse_records) FROM log_envelopes
    UNION ALL SELECT 'silver', 'has_event_type', 'drop', count(*), (SELECT count(*) FROM classify_events) FROM parse_records
    UNION ALL SELECT 'gold', 'has_case_id', 'warn', count(*), count(CaseId) FROM gold_fact_table
)
SELECT layer, rule_name, action, rows_checked, rows_checked - rows_passed AS rows_failed,
       if(action = 'warn', rows_checked, rows_passed) AS rows_kept
FROM counts
