-- A visit is unattended where its next step starts after all earlier ones have ended, or after the last one.
SELECT case_id, waiting_since, next_start
FROM (
  SELECT s.case_id, max(ended) OVER (PARTITION BY s.case_id ORDER BY start_ts, event_seq) AS waiting_since,
         lead(start_ts) OVER (PARTITION BY s.case_id ORDER BY start_ts, event_seq) AS next_start, finished, now
  FROM busy_steps AS s
)
WHERE coalesce(next_start, CASE WHEN NOT finished THEN now END) > waiting_since + INTERVAL 60 MINUTE
