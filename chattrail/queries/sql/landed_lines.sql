-- The non-blank lines of the executor's shipped files, with the fields of their envelopes.
WITH files AS (
    SELECT DISTINCT source_file, landed_at, string_split(file_text, chr(10)) AS lines
    FROM envelope_files
    WHERE contains(string_split(source_file, '/')[-1], 'bot-executor')
), lines AS (
    SELECT source_file, landed_at, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM files
), envelopes AS (
    SELECT *, CASE WHEN json_valid(line) THEN line END AS envelope FROM lines WHERE regexp_matches(line, '\S')
)
SELECT source_file, line_no, landed_at,
       envelope ->> '$.message' AS message,
       envelope ->> '$.kubernetes.pod_name' AS pod_name,
       envelope ->> '$.kubernetes.container_image' AS k8s_image
FROM envelopes
