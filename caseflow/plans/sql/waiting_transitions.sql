SELECT t.line_no, t.case_id, t.activity, t.next_activity, t.start_ts, t.end_ts, t.next_start,
       t.raw_gap_min, CASE WHEN t.raw_gap_min < 0 THEN 0.0 ELSE t.raw_gap_min END AS waiting_min,
       t.date, d.is_holiday, d.is_weekend, d.day_type, t.time_of_day
FROM (SELECT s.*,
             round_even(round_even((epoch_us(next_start) - epoch_us(end_ts)) / 60e6 * 1e9, 0) / 1e9 * 100, 0) / 100 AS raw_gap_min,
             CAST(start_ts AS DATE) AS date,
             CASE WHEN hour(start_ts) BETWEEN 6 AND 17 THEN 'day' ELSE 'night' END AS time_of_day
      FROM discovery_seq s WHERE seq < case_size) t
JOIN day_type_of_dates d ON d.date = t.date
