-- needs: parse_records
WITH matches AS (
    SELECT source_file, line_no, rule_id, rule_label,
           count(*) OVER (PARTITION BY source_file, line_no) AS rules_matched
    FROM parse_records JOIN custom_rules
        ON len(needles) > 0 AND len(needles) = len([x FOR x IN needles IF x != '' AND contains(msg_text, x)])
    QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY rule_rank NULLS LAST, rule_id) = 1
)
SELECT source_file, line_no, rule_id, rule_label, coalesce(rules_matched, 0) AS rules_matched
FROM parse_records LEFT JOIN matches USING (source_file, line_no)
