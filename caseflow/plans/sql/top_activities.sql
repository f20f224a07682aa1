SELECT CAST(row_number() OVER (ORDER BY n DESC, activity) AS INTEGER) AS rank, activity, n
FROM activity_counts ORDER BY n DESC, activity LIMIT 50
