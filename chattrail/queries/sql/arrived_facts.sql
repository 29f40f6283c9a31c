-- The facts with the blocks that were known on arrival.
-- needs: gold_fact_table(full_events = arrived_events)
SELECT * FROM gold_fact_table_of_arrived_events
