SELECT case_id, step_count, duration_minutes, upper_fence
FROM visit_case_summary,
     (SELECT quantile_cont(duration_minutes, 0.75) + 1.5 * (quantile_cont(duration_minutes, 0.75) - quantile_cont(duration_minutes, 0.25)) AS upper_fence
      FROM visit_case_summary) f
WHERE duration_minutes > upper_fence
