SELECT case_id, activity, start_ts, end_ts, event_ts FROM ingest_clean_log
