SELECT shift_filter, hour, count(*) AS n_events, avg(service_min) AS mean_service_min, avg(service_min) > 60 AS over_target
FROM (SELECT *, 'all' AS shift_filter FROM visit_steps_timed UNION ALL SELECT *, shift FROM visit_steps_timed)
GROUP BY shift_filter, hour
