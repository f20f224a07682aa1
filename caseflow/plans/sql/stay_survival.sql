-- Product-limit estimate of visits lasting longer than each minute at which one finished.
SELECT stay_min, CAST(at_risk AS BIGINT) AS at_risk, CAST(finished AS BIGINT) AS finished,
       product(1 - finished / at_risk) OVER (ORDER BY stay_min) AS share_staying
FROM (
  SELECT stay_min, sum(count(*)) OVER (ORDER BY stay_min DESC) AS at_risk, sum(CAST(done AS INTEGER)) AS finished
  FROM (
    SELECT greatest(floor((epoch_us(max(end_ts)) - epoch_us(min(start_ts))) / 60000000.0), 0)::BIGINT AS stay_min,
           bool_or(lower(regexp_replace(activity, {trim}, '', 'g')) IN ('discharge', 'admission to ward', 'transfer to other hospital', 'left without being seen')) AS done
    FROM (SELECT case_id, coalesce(activity, '') AS activity, start_ts, end_ts FROM care_events
          WHERE case_id IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL)
    GROUP BY case_id
  )
  GROUP BY stay_min
)
WHERE finished > 0
