SELECT b.dimension, b.segment, b.n, b.mean_y, b.q1, b.median, b.q3,
       least(min(p.y) FILTER (WHERE p.y >= b.q1 - 1.5 * (b.q3 - b.q1)), b.q1) AS lower_whisker,
       greatest(max(p.y) FILTER (WHERE p.y <= b.q3 + 1.5 * (b.q3 - b.q1)), b.q3) AS upper_whisker,
       count(*) FILTER (WHERE p.y < b.q1 - 1.5 * (b.q3 - b.q1) OR p.y > b.q3 + 1.5 * (b.q3 - b.q1)) AS n_outliers
FROM (SELECT dimension, segment, count(*) AS n, avg(ln(1 + waiting_min)) AS mean_y,
             quantile_cont(ln(1 + waiting_min), 0.25) AS q1, quantile_cont(ln(1 + waiting_min), 0.5) AS median,
             quantile_cont(ln(1 + waiting_min), 0.75) AS q3
      FROM visit_wait_segments WHERE waiting_min > 0 GROUP BY dimension, segment) b
JOIN (SELECT dimension, segment, ln(1 + waiting_min) AS y FROM visit_wait_segments WHERE waiting_min > 0) p
  ON p.dimension = b.dimension AND p.segment = b.segment
GROUP BY b.dimension, b.segment, b.n, b.mean_y, b.q1, b.median, b.q3
