SELECT shift_filter, hour, n_events, mean_service_min, over_target FROM kpi_by_hour WHERE week_filter = 'all'
