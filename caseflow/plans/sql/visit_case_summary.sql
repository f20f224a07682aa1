SELECT case_id, visit_start, visit_end, step_count, duration_minutes
FROM (SELECT case_id, min(timezone('UTC', start_ts)) AS visit_start, max(timezone('UTC', end_ts)) AS visit_end,
             count(*) AS step_count,
             (epoch_us(max(timezone('UTC', end_ts))) - epoch_us(min(timezone('UTC', start_ts)))) / 60e6 AS duration_minutes
      FROM care_events WHERE case_id IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
      GROUP BY case_id)
WHERE duration_minutes > 0
