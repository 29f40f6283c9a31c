-- needs: misunderstood_inputs
SELECT block, row_number() OVER (PARTITION BY block ORDER BY count(*) DESC, input_text)::INT AS place,
       input_text, count(*) AS fallbacks, count(DISTINCT case_id) AS cases
FROM misunderstood_inputs
GROUP BY block, input_text
QUALIFY place <= 10
