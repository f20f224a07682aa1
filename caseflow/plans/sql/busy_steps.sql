SELECT event_seq, case_id, timezone('UTC', start_ts) AS start_ts, timezone('UTC', greatest(start_ts, end_ts)) AS ended,
       timezone('UTC', max(start_ts) OVER ()) AS now,
       bool_or(coalesce(lower(regexp_replace(activity, {trim}, '', 'g')) IN ('discharge', 'admission to ward', 'transfer to other hospital', 'left without being seen'), false))
         OVER (PARTITION BY case_id) AS finished
FROM care_events WHERE case_id IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
