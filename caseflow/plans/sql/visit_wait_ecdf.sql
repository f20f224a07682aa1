SELECT dimension, segment, waiting_min, n, cum / n AS ecdf
FROM (SELECT dimension, segment, waiting_min,
             CAST(sum(count(*)) OVER (PARTITION BY dimension, segment ORDER BY waiting_min) AS BIGINT) AS cum,
             CAST(sum(count(*)) OVER (PARTITION BY dimension, segment) AS BIGINT) AS n
      FROM visit_wait_segments WHERE waiting_min > 0 GROUP BY dimension, segment, waiting_min)
