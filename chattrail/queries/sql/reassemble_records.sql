WITH stripped AS (
    SELECT file_name, line_no, trim(line_text, E' \t\r\n') AS piece
    FROM text_log_lines
    WHERE file_name LIKE '%.txt' AND piece != ''
), marked AS (
    SELECT *, piece LIKE '{%' OR lag(piece, 1, '}') OVER (PARTITION BY file_name ORDER BY line_no) LIKE '%}' AS begins
    FROM stripped
), grouped AS (
    SELECT *, count_if(begins) OVER (PARTITION BY file_name ORDER BY line_no) AS record FROM marked
)
SELECT file_name, min(line_no) AS line_no, count(*) AS line_count, string_agg(piece, ' ' ORDER BY line_no) AS record_text
FROM grouped
GROUP BY file_name, record
HAVING record_text LIKE '{%' AND json_valid(record_text)
