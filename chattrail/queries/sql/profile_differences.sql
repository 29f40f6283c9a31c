-- needs: reassembled_lines, legacy_navigation, legacy_calls, legacy_messages, legacy_context, legacy_engine_errors
-- needs: stream_category_fanout(log_envelopes = reassembled_lines)
WITH older (source_file, line_no, folder, legacy_value) AS (
    SELECT Origen_Archivo, line_no, '1_Navegacion', Detalle FROM legacy_navigation
    UNION ALL SELECT Origen_Archivo, line_no, '2_Integraciones', Tipo_Error FROM legacy_calls
    UNION ALL SELECT Origen_Archivo, line_no, '3_Mensajes', Texto FROM legacy_messages
    UNION ALL SELECT Origen_Archivo, line_no, '4_Contexto', Valor FROM legacy_context
    UNION ALL SELECT Origen_Archivo, line_no, '5_Errores_Motor', Detalle FROM legacy_engine_errors
)
SELECT source_file AS file_name, line_no,
       coalesce(folder, 'none') AS legacy_category, coalesce(category, 'none') AS current_category,
       legacy_value, detail AS current_value
FROM older FULL JOIN stream_category_fanout_of_reassembled_lines USING (source_file, line_no)
WHERE folder IS DISTINCT FROM category OR legacy_value IS DISTINCT FROM detail
