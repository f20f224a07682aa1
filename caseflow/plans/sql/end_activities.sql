SELECT activity, count(*) AS n_cases FROM discovery_seq WHERE seq = case_size GROUP BY activity
