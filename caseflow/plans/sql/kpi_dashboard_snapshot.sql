SELECT shift_filter, week_filter, n_events FROM kpi_event_total
