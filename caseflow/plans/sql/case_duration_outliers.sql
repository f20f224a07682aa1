SELECT case_id, event_count, encounter_duration_minutes, upper_fence
FROM case_summary,
     (SELECT quantile_cont(encounter_duration_minutes, 0.75)
             + 1.5 * (quantile_cont(encounter_duration_minutes, 0.75) - quantile_cont(encounter_duration_minutes, 0.25)) AS upper_fence
      FROM case_summary) f
WHERE encounter_duration_minutes > upper_fence
