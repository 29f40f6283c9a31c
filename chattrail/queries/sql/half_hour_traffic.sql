-- needs: gold_fact_table
WITH slots AS (
    SELECT unnest(generate_series(min(slot), max(slot), INTERVAL 30 MINUTE)) AS slot
    FROM (SELECT (dia_real || ' ' || Intervalo || ':00')::TIMESTAMP AS slot FROM gold_fact_table)
), labels AS (
    SELECT strftime(slot, '%Y-%m-%d') AS dia_real, strftime(slot, '%H:%M') AS Intervalo FROM slots
)
SELECT dia_real, Intervalo, count(TABLA) AS facts, count(DISTINCT CaseId) AS cases, count(DISTINCT UserId) AS users,
       count(*) FILTER (TABLA = '2_Integraciones') AS calls,
       count(*) FILTER (TABLA = '2_Integraciones' AND Estado = 'Error') AS failed_calls,
       count(*) FILTER (TABLA = '5_Errores_Motor') AS engine_errors
FROM labels LEFT JOIN gold_fact_table USING (dia_real, Intervalo)
GROUP BY dia_real, Intervalo
