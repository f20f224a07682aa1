SELECT s.dimension, s.segment, coalesce(q.n, 0) AS n,
       round_even(round_even(q.median * 1e9, 0) / 1e9 * 100, 0) / 100 AS median,
       round_even(round_even(q.p90 * 1e9, 0) / 1e9 * 100, 0) / 100 AS p90,
       round_even(round_even(q.p95 * 1e9, 0) / 1e9 * 100, 0) / 100 AS p95,
       round_even(round_even(q.p99 * 1e9, 0) / 1e9 * 100, 0) / 100 AS p99
FROM (VALUES ('time_of_day', 'day'), ('time_of_day', 'night'), ('weekend', 'weekday'), ('weekend', 'weekend'),
             ('day_type', 'holiday'), ('day_type', 'weekend'), ('day_type', 'weekday')) s(dimension, segment)
LEFT JOIN (
  SELECT dimension, segment, count(*) AS n,
         quantile_cont(waiting_min, 0.5) AS median, quantile_cont(waiting_min, 0.9) AS p90,
         quantile_cont(waiting_min, 0.95) AS p95, quantile_cont(waiting_min, 0.99) AS p99
  FROM (SELECT 'time_of_day' AS dimension, time_of_day AS segment, waiting_min FROM visit_transitions
        UNION ALL SELECT 'weekend', CASE WHEN is_weekend THEN 'weekend' ELSE 'weekday' END, waiting_min FROM visit_transitions
        UNION ALL SELECT 'day_type', day_type, waiting_min FROM visit_transitions)
  WHERE waiting_min > 0 GROUP BY dimension, segment) q
  ON q.dimension = s.dimension AND q.segment = s.segment
