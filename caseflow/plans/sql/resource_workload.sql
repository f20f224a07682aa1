-- Steps and mean service minutes per staff role and UTC hour of day.
SELECT resource, CAST(hour(start_ts AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS n_steps,
       avg(greatest(epoch_us(end_ts) - epoch_us(start_ts), 0) / 60000000.0) AS mean_service_min
FROM care_events
WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
GROUP BY ALL
