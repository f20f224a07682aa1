-- Each hour is compared with the steps that run in it; the most at once is found at the starts of steps and of the hour.
SELECT h.resource, h.hour_start,
       (SELECT max(n) FROM (
          SELECT (SELECT count(*) FROM timed_steps AS s WHERE s.resource IS NOT DISTINCT FROM h.resource AND s.start_ts <= m.at AND s.end_ts > m.at) AS n
          FROM (SELECT h.hour_start AS at UNION SELECT start_ts FROM timed_steps AS t
                WHERE t.resource IS NOT DISTINCT FROM h.resource AND t.start_ts >= h.hour_start AND t.start_ts < h.hour_start + INTERVAL 1 HOUR) AS m
       )) AS peak,
       h.staff_hours
FROM (
  SELECT resource, hour_start,
         sum(epoch_us(least(end_ts, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(start_ts, hour_start))) / 3600000000.0 AS staff_hours
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', start_ts), end_ts - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start FROM timed_steps)
  GROUP BY resource, hour_start
) AS h
