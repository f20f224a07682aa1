SELECT DISTINCT shift_filter, year_week FROM kpi_rows
