-- The engine error that an event of any type mentions, if any.
-- needs: classified_texts
SELECT source_file, line_no, CASE
    WHEN contains(msg_text, 'produjo un error: SyntaxError') THEN 'SyntaxError (Regla Bot)'
    WHEN contains(msg_text, 'Hubo un error al invocar a la API de integración') THEN 'Fallo Crítico API (No conectó)'
    WHEN contains(msg_text, 'No se continuara la ejecucion del caso') THEN 'Flujo Roto (Sin transición)'
END AS err_type
FROM classified_texts
