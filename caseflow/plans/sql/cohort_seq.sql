-- Discovery events of the 50-case cohort (cases of 2+ events) with position, size and successor.
SELECT *, lead(activity) OVER w AS next_activity, lead(start_ts) OVER w AS next_start
FROM (
  SELECT line_no, case_id, {category} AS activity, start_ts, end_ts,
         CAST(row_number() OVER (PARTITION BY case_id ORDER BY start_ts, end_ts, line_no) AS INTEGER) AS seq,
         count(*) OVER (PARTITION BY case_id) AS case_size
  FROM (SELECT *, coalesce(lower(regexp_replace(activity, {trim}, '', 'g')), 'unknown_activity') AS label FROM first_cases)
)
WHERE case_size >= 2
WINDOW w AS (PARTITION BY case_id ORDER BY seq)
