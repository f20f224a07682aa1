-- US federal and Massachusetts holidays for the UTC years of clean starts, plus the next year.
SELECT date, name FROM all_holidays
WHERE y BETWEEN (SELECT min(year(start_ts)) FROM clean_log) AND (SELECT max(year(start_ts)) FROM clean_log) + 1
