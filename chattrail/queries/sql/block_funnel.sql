-- needs: block_visits
WITH RECURSIVE steps (step_no, block) AS (
    VALUES (1, 'Menú principal'), (2, 'Pago inicio'), (3, 'Pago medio'), (4, 'Pago cobro'), (5, 'Pago confirmado')
), reached AS (
    SELECT DISTINCT case_id, 0 AS step_no, 0::BIGINT AS visit_no, NULL::TIMESTAMP AS began, NULL::TIMESTAMP AS entered_at
    FROM block_visits
    UNION ALL
    SELECT r.case_id, s.step_no, min(v.visit_no), coalesce(r.began, min(v.entered_at)), min(v.entered_at)
    FROM reached AS r
    JOIN steps AS s ON s.step_no = r.step_no + 1
    JOIN block_visits AS v ON v.case_id = r.case_id AND v.block = s.block AND v.visit_no > r.visit_no
    GROUP BY r.case_id, s.step_no, r.began
)
SELECT step_no, block, count(case_id) AS cases,
       count(case_id) / nullif(lag(count(case_id)) OVER (ORDER BY step_no), 0) AS conversion,
       list_sort(list((epoch_us(entered_at) - epoch_us(began)) // 1000))[(count(case_id) + 1) // 2] AS median_ms
FROM steps LEFT JOIN reached USING (step_no)
GROUP BY step_no, block
