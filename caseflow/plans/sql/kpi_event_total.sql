SELECT shift_filter, 'all' AS week_filter, count(*) AS n_events FROM kpi_rows GROUP BY shift_filter
UNION ALL
SELECT shift_filter, year_week, count(*) FROM kpi_rows GROUP BY shift_filter, year_week
