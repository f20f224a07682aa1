-- Steps that take time, each once.
SELECT DISTINCT case_id, activity, resource, timezone('UTC', start_ts) AS start_ts, timezone('UTC', end_ts) AS end_ts
FROM care_events WHERE start_ts < end_ts
