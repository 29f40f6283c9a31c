-- Bogota has kept to five hours behind UTC since 1993.
-- needs: parse_records
WITH split AS (
    SELECT source_file, line_no, regexp_extract(
        time_text, '^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):?(\d\d)?)?$',
        ['clock', 'sign', 'hours', 'minutes']) AS part
    FROM parse_records
), instants AS (
    SELECT source_file, line_no,
           ('0' || part.hours)::INT * 60 + ('0' || part.minutes)::INT AS shift,
           try_cast(part.clock AS TIMESTAMP) - to_minutes(if(part.sign = '-', -shift, shift)) AS ts_utc,
           ts_utc - INTERVAL 5 HOUR AS wall
    FROM split
)
SELECT source_file, line_no, ts_utc,
       strftime(wall, '%Y-%m-%d %H:%M:%S.%g') AS fecha_real,
       strftime(wall, '%Y-%m-%d') AS dia_real,
       strftime(wall, '%H:') || if(minute(wall) < 30, '00', '30') AS intervalo_30min,
       ts_utc::VARCHAR AS ts_text
FROM instants
