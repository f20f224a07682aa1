SELECT regexp_replace(activity, {trim}, '', 'g') AS activity, count(*) AS n FROM clean_log GROUP BY 1
