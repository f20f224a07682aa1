SELECT 'start' AS position, activity, count(*) AS n_cases FROM visit_seq WHERE seq = 1 GROUP BY activity
UNION ALL
SELECT 'end', activity, count(*) FROM visit_seq WHERE seq = case_size GROUP BY activity
