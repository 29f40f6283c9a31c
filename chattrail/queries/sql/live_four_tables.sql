-- needs: arrived_facts(log_envelopes = landed_lines)
SELECT * FROM arrived_facts_of_landed_lines
