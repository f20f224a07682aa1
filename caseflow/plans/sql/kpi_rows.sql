-- Each readable line once under shift filter 'all' and once under its own shift.
SELECT *, 'all' AS shift_filter FROM kpi_service_times
UNION ALL
SELECT *, shift AS shift_filter FROM kpi_service_times
