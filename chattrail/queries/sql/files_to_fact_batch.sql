-- needs: gold_fact_table(log_envelopes = landed_lines)
SELECT * FROM gold_fact_table_of_landed_lines
