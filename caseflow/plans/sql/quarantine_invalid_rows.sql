SELECT line_no, source_file,
       CASE WHEN encounter IS NULL THEN 'missing_case' WHEN start_ts IS NULL THEN 'bad_start' ELSE 'bad_stop' END AS reason,
       "start", "stop", encounter, description
FROM parsed_lines
WHERE encounter IS NULL OR start_ts IS NULL OR end_ts IS NULL
