-- Top 50 trimmed labels among the cohort's events, ties by label.
SELECT CAST(row_number() OVER (ORDER BY n DESC, activity) AS INTEGER) AS rank, activity, n
FROM (SELECT regexp_replace(activity, {trim}, '', 'g') AS activity, count(*) AS n FROM first_cases GROUP BY 1)
ORDER BY n DESC, activity LIMIT 50
