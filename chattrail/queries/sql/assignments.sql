-- The timed events that set a business variable or the customer segment.
-- needs: full_events
SELECT case_id, seq, ts_utc,
       if(var_es_contexto, var_nombre, ctx_variable) AS variable_name,
       if(var_es_contexto, var_valor, ctx_valor) AS variable_value
FROM full_events
WHERE ts_utc IS NOT NULL AND (var_es_contexto OR event_type = 'context')
