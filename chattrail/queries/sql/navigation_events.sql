-- needs: classified_texts, navigation_forms
SELECT source_file, line_no, case_id, label AS nav_evento,
       CASE rule_no
           WHEN 1 THEN trim(regexp_extract(msg_text, 'Bloque actual:\s*([^\r\n]+)\r?\n?$', 1), ' ')
           WHEN 2 THEN trim(regexp_extract(msg_text, 'ejecución en el bloque\s*([^\r\n]+)\r?\n?$', 1), ' ')
           ELSE description
       END AS nav_bloque
FROM classified_texts JOIN navigation_forms ON form = CASE
    WHEN rule_no NOT BETWEEN 4 AND 7 THEN rule_no
    WHEN contains(msg_text, 'ya fue visitado en esta ejecución') THEN 3
    WHEN contains(msg_text, 'El caso es nuevo') THEN 5
    ELSE rule_no
END
