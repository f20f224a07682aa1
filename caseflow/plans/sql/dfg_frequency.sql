SELECT activity AS source, next_activity AS target, count(*) AS frequency
FROM discovery_seq WHERE seq < case_size GROUP BY ALL
