SELECT t.case_id, t.activity, t.next_activity, t.start_ts, t.end_ts, t.next_start,
       t.raw_gap_min, CASE WHEN t.raw_gap_min < 0 THEN 0.0 ELSE t.raw_gap_min END AS waiting_min,
       t.date, t.is_holiday, isodow(t.date) >= 6 AS is_weekend,
       CASE WHEN t.is_holiday THEN 'holiday' WHEN isodow(t.date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type
FROM (SELECT s.*,
             round_even(round_even((epoch_us(next_start) - epoch_us(end_ts)) / 60e6 * 1e9, 0) / 1e9 * 100, 0) / 100 AS raw_gap_min,
             CAST(start_ts AS DATE) AS date,
             CAST(start_ts AS DATE) IN (SELECT date FROM all_holidays) AS is_holiday
      FROM cohort_seq s WHERE seq < case_size) t
