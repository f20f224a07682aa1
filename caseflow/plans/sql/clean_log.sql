SELECT line_no, encounter AS case_id, coalesce(description, 'UNKNOWN_ACTIVITY') AS activity, start_ts, end_ts
FROM parsed_lines
WHERE encounter IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
