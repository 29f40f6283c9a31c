WITH bodies AS (
    SELECT source_file, line_no, CASE WHEN json_valid(message) THEN message END AS body FROM log_envelopes
)
SELECT source_file, line_no,
       body ->> '$.payload.caseId' AS case_id,
       body ->> '$.payload.userId' AS user_id,
       body ->> '$.payload.messageId' AS message_id,
       body ->> '$.level' AS log_level,
       body ->> '$.msg' AS msg_text,
       body ->> '$.time' AS time_text
FROM bodies
WHERE case_id IS NOT NULL
