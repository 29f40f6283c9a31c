-- needs: failed_calls
SELECT int_nombre,
       row_number() OVER (PARTITION BY int_nombre ORDER BY count(*) DESC, int_motivo_error)::INT AS place,
       int_tipo_error, int_motivo_error, count(*) AS failures, count(DISTINCT case_id) AS cases,
       count(*) / sum(count(*)) OVER (PARTITION BY int_nombre) AS share
FROM failed_calls
GROUP BY int_nombre, int_tipo_error, int_motivo_error
QUALIFY place <= 5
