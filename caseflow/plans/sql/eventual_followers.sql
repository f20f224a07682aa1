-- Steps that follow another at any distance, from the first source of a visit to the first target after it.
SELECT source, target, count(*) AS n_visits, quantile_cont(minutes, 0.5) AS median_min, quantile_cont(minutes, 0.9) AS p90_min
FROM (
  SELECT f.activity AS source, t.activity AS target, (epoch_us(min(t.start_ts)) - epoch_us(min(f.start_ts))) / 60000000.0 AS minutes
  FROM (SELECT case_id, activity, min(seq) AS seq, min(start_ts) AS start_ts FROM visit_seq GROUP BY ALL) f
  JOIN visit_seq t ON t.case_id = f.case_id AND t.seq > f.seq
  GROUP BY f.case_id, f.activity, t.activity
)
GROUP BY source, target
