SELECT case_id, encounter_start, encounter_end, event_count, encounter_duration_minutes,
       encounter_duration_minutes / 60 AS total_hours
FROM (SELECT case_id, min(start_ts) AS encounter_start, max(end_ts) AS encounter_end, count(*) AS event_count,
             (epoch_us(max(end_ts)) - epoch_us(min(start_ts))) / 60e6 AS encounter_duration_minutes
      FROM clean_log GROUP BY case_id)
WHERE encounter_duration_minutes > 0
