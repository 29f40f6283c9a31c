-- needs: parse_records, full_events
WITH lines AS (
    SELECT make_timestamp(epoch_us(landed_at))::DATE AS delivery_day, count(*) AS shipped, count(message) AS messages,
           count(r.case_id) AS records, count(event_type) AS events,
           count(*) FILTER (event_type != 'variable' OR var_es_contexto) AS facts
    FROM log_envelopes
    LEFT JOIN parse_records AS r USING (source_file, line_no)
    LEFT JOIN full_events USING (source_file, line_no)
    GROUP BY 1
), counts (delivery_day, layer, rule_name, action, rows_checked, rows_passed) AS (
    SELECT delivery_day, 'bronze', 'valid_message', 'warn', shipped, messages FROM lines
    UNION ALL SELECT delivery_day, 'bronze', 'has_source_file', 'warn', shipped, shipped FROM lines
    UNION ALL SELECT delivery_day, 'silver', 'has_case_id', 'drop', shipped, records FROM lines
    UNION ALL SELECT delivery_day, 'silver', 'has_event_type', 'drop', records, events FROM lines
    UNION ALL SELECT delivery_day, 'gold', 'has_case_id', 'warn', facts, facts FROM lines
)
SELECT delivery_day, layer, rule_name, action, rows_checked, rows_checked - rows_passed AS rows_failed,
       if(action = 'warn', rows_checked, rows_passed) AS rows_kept,
       sum(rows_failed) OVER (PARTITION BY layer, rule_name ORDER BY delivery_day)::BIGINT AS failed_so_far
FROM counts
