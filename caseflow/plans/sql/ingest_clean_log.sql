SELECT case_id, activity, start_ts, end_ts, start_ts AS event_ts FROM first_cases
