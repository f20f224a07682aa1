-- One row per clean event with its place in the case and the time since the start before it.
SELECT line_no, case_id, regexp_replace(activity, {trim}, '', 'g') AS activity, start_ts,
       CAST(row_number() OVER w AS INTEGER) AS seq,
       (epoch_us(start_ts) - epoch_us(lag(start_ts) OVER w)) / 60000000.0 AS minutes_since_previous,
       dayname(start_ts) AS day_name
FROM clean_log
WINDOW w AS (PARTITION BY case_id ORDER BY start_ts, end_ts, line_no)
