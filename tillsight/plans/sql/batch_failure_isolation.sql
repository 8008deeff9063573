-- The fate of each output when question_2 cannot be computed and question_5_cities not written.
SELECT output_name,
       CASE output_name WHEN 'question_2' THEN 'query_failed'
                        WHEN 'question_5_cities' THEN 'write_failed'
                        ELSE 'written' END AS status,
       if(status = 'written', t.row_count, NULL) AS row_count
FROM ($batch_control_totals) t
WHERE output_name LIKE 'question%'
UNION ALL
SELECT 'report', 'skipped', NULL
