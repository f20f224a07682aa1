SELECT line_no, encounter AS case_id,
       CASE WHEN d < 0 THEN 0.0 ELSE d END AS service_min,
       CAST(start_ts AS DATE) AS date,
       CAST(hour(start_ts) AS INTEGER) AS hour,
       CASE WHEN hour(start_ts) BETWEEN 6 AND 17 THEN 'day' ELSE 'night' END AS shift,
       dayname(start_ts) AS day_name,
       dayname(start_ts) || ', ' || strftime(start_ts, '%d-%m') AS day_label,
       strftime(start_ts, '%Y - Week %U') AS year_week
FROM (SELECT *, (epoch_us(end_ts) - epoch_us(start_ts)) / 60e6 AS d
      FROM parsed_lines WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL)
