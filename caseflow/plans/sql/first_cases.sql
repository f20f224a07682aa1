SELECT * FROM clean_log
WHERE case_id IN (SELECT case_id FROM clean_log GROUP BY case_id ORDER BY min(line_no), case_id LIMIT 50)
