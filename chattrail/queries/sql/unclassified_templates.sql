-- needs: parse_records, classify_events, local_times
SELECT coalesce(array_to_string([
           if(regexp_matches(word, '[0-9]'), '<*>', word)
           FOR word IN regexp_extract_all(msg_text, '[^ \t\r\n]+')], ' '), '') AS template,
       count(*) AS records, count(DISTINCT case_id) AS cases,
       min(ts_utc) AS first_seen, max(ts_utc) AS last_seen, min(msg_text) AS example
FROM parse_records
JOIN local_times USING (source_file, line_no)
ANTI JOIN classify_events USING (source_file, line_no)
WHERE msg_text IS NOT NULL
GROUP BY template
