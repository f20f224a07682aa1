SELECT patient, case_id, stay_start, stay_end, days AS days_since_discharge, coalesce(days BETWEEN 0 AND 30, false) AS is_readmission
FROM (
  SELECT *, (epoch_us(stay_start) - epoch_us(max(stay_end) OVER (
              PARTITION BY patient ORDER BY stay_start, case_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) / 86400000000.0 AS days
  FROM (SELECT patient, encounter AS case_id, min(start_ts) AS stay_start, max(end_ts) AS stay_end FROM parsed_lines
        WHERE encounter IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL GROUP BY patient, encounter)
)
