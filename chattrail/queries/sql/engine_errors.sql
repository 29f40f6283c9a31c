-- needs: classified_texts, error_mentions
SELECT source_file, line_no, case_id, err_type,
       if(contains(msg_text, 'No se continuara la ejecucion'),
          'El usuario se quedó estancado porque falta flecha de diseño', msg_text) AS err_detalle
FROM classified_texts JOIN error_mentions USING (source_file, line_no)
WHERE event_type = 'engine_error'
