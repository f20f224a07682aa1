SELECT activity, count(*) AS n_events, count(DISTINCT case_id) AS n_cases FROM discovery_seq GROUP BY activity
