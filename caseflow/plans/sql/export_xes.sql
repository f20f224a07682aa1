-- What the exported log holds: every clean event at its place in its case, without characters that XML forbids.
SELECT case_id, CAST(row_number() OVER (PARTITION BY case_id ORDER BY start_ts, end_ts, line_no) AS INTEGER) AS seq,
       regexp_replace(activity, '[\x00-\x08\x0B\x0C\x0E-\x1F]', '', 'g') AS activity, start_ts, end_ts
FROM clean_log
