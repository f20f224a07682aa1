SELECT date, dayname(date) AS day_name, is_holiday, is_weekend,
       CASE WHEN is_holiday THEN 'holiday' WHEN is_weekend THEN 'weekend' ELSE 'weekday' END AS day_type
FROM (SELECT d AS date, d IN (SELECT date FROM all_holidays) AS is_holiday, isodow(d) >= 6 AS is_weekend
      FROM (SELECT DISTINCT CAST(start_ts AS DATE) AS d FROM clean_log))
