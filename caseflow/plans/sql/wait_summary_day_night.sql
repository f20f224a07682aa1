SELECT segment, n, median, p90, p95, p99 FROM wait_summary_by_segment WHERE dimension = 'time_of_day'
