-- Placeable emergency steps with categories, visits of 2+ steps, position, size and successor.
SELECT *, lead(activity) OVER w AS next_activity, lead(start_ts) OVER w AS next_start
FROM (
  SELECT event_seq, case_id, {category} AS activity, start_ts, end_ts,
         CAST(row_number() OVER (PARTITION BY case_id ORDER BY start_ts, end_ts, event_seq) AS INTEGER) AS seq,
         count(*) OVER (PARTITION BY case_id) AS case_size
  FROM (SELECT event_seq, case_id, timezone('UTC', start_ts) AS start_ts, timezone('UTC', end_ts) AS end_ts,
               coalesce(lower(regexp_replace(activity, {trim}, '', 'g')), 'unknown_activity') AS label
        FROM care_events WHERE case_id IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL)
)
WHERE case_size >= 2
WINDOW w AS (PARTITION BY case_id ORDER BY seq)
