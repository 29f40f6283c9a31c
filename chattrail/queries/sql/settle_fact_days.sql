-- needs: gold_fact_table, arrived_facts
WITH days (dia_real) AS (VALUES ('2025-03-04'), ('2025-03-10'), ('2025-03-11'), ('2025-03-20'))
SELECT * FROM gold_fact_table SEMI JOIN days USING (dia_real)
UNION ALL
SELECT * FROM arrived_facts ANTI JOIN days USING (dia_real)
