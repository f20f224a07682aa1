SELECT shift_filter, year_week, day_label, min(day_name) AS day_name, CAST(min(isodow(date)) AS INTEGER) AS weekday_no,
       count(*) AS n_events, avg(service_min) AS mean_service_min
FROM kpi_rows GROUP BY shift_filter, year_week, day_label
