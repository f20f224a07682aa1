SELECT source, target, frequency, mean_seconds,
       round_even(round_even(mean_seconds / 60 * 1e9, 0) / 1e9 * 100, 0) / 100 AS mean_minutes
FROM (SELECT activity AS source, next_activity AS target, count(*) AS frequency,
             avg((epoch_us(next_start) - epoch_us(start_ts)) / 1e6) AS mean_seconds
      FROM discovery_seq WHERE seq < case_size GROUP BY ALL)
