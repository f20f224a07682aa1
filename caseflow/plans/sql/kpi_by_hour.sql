SELECT shift_filter, week_filter, hour, n_events, mean_service_min, mean_service_min > 60 AS over_target
FROM (SELECT shift_filter, 'all' AS week_filter, hour, count(*) AS n_events, avg(service_min) AS mean_service_min
      FROM kpi_rows GROUP BY shift_filter, hour
      UNION ALL
      SELECT shift_filter, year_week, hour, count(*), avg(service_min)
      FROM kpi_rows GROUP BY shift_filter, year_week, hour)
