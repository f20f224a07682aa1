SELECT activity, count(*) AS n_cases FROM discovery_seq WHERE seq = 1 GROUP BY activity
