SELECT activity, next_activity, day_type, count(*) AS n, avg(waiting_min) AS mean_wait_min,
       quantile_cont(waiting_min, 0.5) AS median_wait_min, count(*) FILTER (WHERE waiting_min > 0) AS n_positive
FROM waiting_transitions GROUP BY activity, next_activity, day_type
