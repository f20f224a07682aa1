SELECT request_id, activity, count(*) AS n
FROM (SELECT request_id, regexp_replace(unnest(procedures), {trim}, '', 'g') AS activity FROM scoring_requests)
WHERE activity IN (SELECT activity FROM top_activities)
GROUP BY request_id, activity
