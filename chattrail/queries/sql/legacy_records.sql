-- needs: reassemble_records, message_forms
WITH fields AS (
    SELECT record_text ->> '$.time' AS Timestamp_Original_UTC,
           replace(Timestamp_Original_UTC, 'Z', '')[:23] AS head,
           CASE WHEN regexp_full_match(head, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
                THEN try_cast(head AS TIMESTAMP) - INTERVAL 5 HOUR END AS wall,
           record_text ->> '$.payload.caseId' AS CaseId,
           record_text ->> '$.payload.userId' AS UserId,
           record_text ->> '$.payload.messageId' AS MessageId,
           record_text ->> '$.level' AS "Level",
           regexp_replace(record_text ->> '$.msg', '[\r\n]', ' ', 'g') AS msg_text,
           file_name, line_no
    FROM reassemble_records
    WHERE json_extract(record_text, '$.payload.caseId')::VARCHAR NOT IN ('null', '""', '0', 'false', '[]', '{}')
)
SELECT Timestamp_Original_UTC,
       strftime(wall, '%Y-%m-%d %H:%M:%S.%g') AS Fecha_Real,
       strftime(wall, '%Y-%m-%d') AS Dia_Real,
       strftime(wall, '%H:') || if(minute(wall) < 30, '00', '30') AS Intervalo_30min,
       CaseId, UserId, MessageId, "Level", msg_text, min(rule_no) AS rule_no, file_name AS Origen_Archivo, line_no
FROM fields JOIN message_forms ON contains(msg_text, needle) AND contains(msg_text, second_needle)
GROUP BY ALL
