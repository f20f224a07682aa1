SELECT s.case_id, s.encounter_start, s.encounter_end, s.event_count, s.encounter_duration_minutes, s.total_hours,
       map_from_entries(list((v.activity, coalesce(m.n, 0)) ORDER BY v.rank)) AS proc_counts
FROM (SELECT case_id, min(start_ts) AS encounter_start, max(end_ts) AS encounter_end, count(*) AS event_count,
             (epoch_us(max(end_ts)) - epoch_us(min(start_ts))) / 60e6 AS encounter_duration_minutes,
             (epoch_us(max(end_ts)) - epoch_us(min(start_ts))) / 60e6 / 60 AS total_hours
      FROM first_cases GROUP BY case_id) s
CROSS JOIN cohort_vocabulary v
LEFT JOIN (SELECT case_id, regexp_replace(activity, {trim}, '', 'g') AS activity, count(*) AS n
           FROM first_cases GROUP BY 1, 2) m
  ON m.case_id = s.case_id AND m.activity = v.activity
WHERE s.encounter_duration_minutes > 0
GROUP BY s.case_id, s.encounter_start, s.encounter_end, s.event_count, s.encounter_duration_minutes, s.total_hours
