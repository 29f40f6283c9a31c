-- needs: gold_fact_table
SELECT Bloque, Concepto, count(*) AS calls,
       count(*) FILTER (Tipo_Error = 'Sin Error') AS ok,
       count(*) FILTER (Tipo_Error = 'Error Interno Bot') AS internal,
       count(*) FILTER (Tipo_Error = 'Timeout / Sin Respuesta') AS no_response,
       count(*) FILTER (Tipo_Error = 'Error de Formato') AS bad_format,
       count(*) FILTER (Tipo_Error = 'Error de Petición (4xx)') AS http_4xx,
       count(*) FILTER (Tipo_Error = 'Error de Servidor (5xx)') AS http_5xx,
       count(*) FILTER (Tipo_Error = 'Error de Lógica/Negocio') AS business,
       count(DISTINCT CaseId) FILTER (Estado = 'Error') AS cases_hit
FROM gold_fact_table
WHERE TABLA = '2_Integraciones'
GROUP BY Bloque, Concepto
