SELECT CAST(row_number() OVER (ORDER BY mean_wait_min DESC, activity, next_activity) AS INTEGER) AS rank,
       activity, next_activity, n, mean_wait_min, max_wait_min
FROM (SELECT activity, next_activity, count(*) AS n, avg(waiting_min) AS mean_wait_min, max(waiting_min) AS max_wait_min
      FROM waiting_transitions GROUP BY activity, next_activity)
ORDER BY rank LIMIT 10
