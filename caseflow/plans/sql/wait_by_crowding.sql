SELECT activity, next_activity, count(*) AS n, avg(waiting_min) AS mean_wait_min, avg(present) AS mean_present,
       CASE WHEN min(present) < max(present) THEN regr_slope(waiting_min, present) END AS min_per_patient
FROM (
  SELECT t.*, (SELECT count(*) FROM visit_case_summary AS v WHERE v.visit_start <= t.end_ts AND v.visit_end > t.end_ts) AS present
  FROM visit_transitions AS t
)
GROUP BY activity, next_activity
