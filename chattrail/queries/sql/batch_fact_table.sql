-- needs: gold_fact_table
SELECT * FROM gold_fact_table
