-- needs: files_to_fact_batch
SELECT * FROM files_to_fact_batch
