-- needs: gold_fact_table
SELECT (3 - grouping(dia_real) - grouping(TABLA) - grouping(Concepto))::INT AS depth, dia_real, TABLA, Concepto,
       count(*) AS facts, count(DISTINCT CaseId) AS cases, count(DISTINCT UserId) AS users
FROM gold_fact_table
GROUP BY ROLLUP (dia_real, TABLA, Concepto)
