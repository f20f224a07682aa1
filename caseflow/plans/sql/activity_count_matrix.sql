SELECT case_id, activity, count(*) AS n
FROM (SELECT case_id, regexp_replace(activity, {trim}, '', 'g') AS activity FROM clean_log)
WHERE activity IN (SELECT activity FROM top_activities)
GROUP BY case_id, activity
