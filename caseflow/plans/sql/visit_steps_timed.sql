SELECT CAST(hour(timezone('UTC', start_ts)) AS INTEGER) AS hour,
       CASE WHEN hour(timezone('UTC', start_ts)) BETWEEN 6 AND 17 THEN 'day' ELSE 'night' END AS shift,
       greatest((epoch_us(end_ts) - epoch_us(start_ts)) / 60e6, 0.0) AS service_min
FROM care_events WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
