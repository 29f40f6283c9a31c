-- needs: integration_calls
WITH measured AS (
    SELECT * FROM integration_calls WHERE int_duracion_ms IS NOT NULL
), medians AS (
    SELECT int_nombre, list_sort(list(int_duracion_ms))[(count(*) + 1) // 2] AS median_ms
    FROM measured
    GROUP BY int_nombre
    HAVING count(*) >= 10
), norms AS (
    SELECT int_nombre, median_ms, list_sort(list(abs(int_duracion_ms - median_ms)))[(count(*) + 1) // 2] AS mad_ms
    FROM measured JOIN medians USING (int_nombre)
    GROUP BY int_nombre, median_ms
)
SELECT source_file, line_no, case_id, int_nombre, int_duracion_ms, median_ms, mad_ms
FROM measured JOIN norms USING (int_nombre)
WHERE int_duracion_ms > median_ms + 6 * mad_ms::HUGEINT
