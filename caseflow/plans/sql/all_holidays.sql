-- Holidays and observed days, tagged with the year (y) whose rule produced them.
SELECT y, date, name FROM holiday_rules
UNION ALL
SELECT y, CASE isodow(date) WHEN 6 THEN date - 1 ELSE date + 1 END, name || ' (observed)'
FROM holiday_rules WHERE observed AND isodow(date) IN (6, 7)
