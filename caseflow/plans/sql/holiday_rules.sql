-- One row per holiday and year (y) over a wide year range; observed marks the five fixed-date federal holidays.
SELECT * FROM (
  SELECT y, make_date(y, 1, 1) AS date, 'New Year''s Day' AS name, true AS observed FROM calendar_years
  UNION ALL SELECT y, make_date(y, 1, 1) + CAST((8 - isodow(make_date(y, 1, 1))) % 7 AS INTEGER) + 14, 'Martin Luther King Jr. Day', false FROM calendar_years
  UNION ALL SELECT y, make_date(y, 2, 1) + CAST((8 - isodow(make_date(y, 2, 1))) % 7 AS INTEGER) + 14, 'Washington''s Birthday', false FROM calendar_years
  UNION ALL SELECT y, make_date(y, 3, 17), 'Evacuation Day', false FROM calendar_years
  UNION ALL SELECT y, make_date(y, 4, 1) + CAST((8 - isodow(make_date(y, 4, 1))) % 7 AS INTEGER) + 14, 'Patriots'' Day', false FROM calendar_years
  UNION ALL SELECT y, make_date(y, 5, 31) - CAST((isodow(make_date(y, 5, 31)) - 1) % 7 AS INTEGER), 'Memorial Day', false FROM calendar_years
  UNION ALL SELECT y, make_date(y, 6, 19), 'Juneteenth National Independence Day', true FROM calendar_years WHERE y >= 2021
  UNION ALL SELECT y, make_date(y, 7, 4), 'Independence Day', true FROM calendar_years
  UNION ALL SELECT y, make_date(y, 9, 1) + CAST((8 - isodow(make_date(y, 9, 1))) % 7 AS INTEGER), 'Labor Day', false FROM calendar_years
  UNION ALL SELECT y, make_date(y, 10, 1) + CAST((8 - isodow(make_date(y, 10, 1))) % 7 AS INTEGER) + 7, 'Columbus Day', false FROM calendar_years
  UNION ALL SELECT y, make_date(y, 11, 11), 'Veterans Day', true FROM calendar_years
  UNION ALL SELECT y, make_date(y, 11, 1) + CAST((11 - isodow(make_date(y, 11, 1))) % 7 AS INTEGER) + 21, 'Thanksgiving', false FROM calendar_years
  UNION ALL SELECT y, make_date(y, 12, 25), 'Christmas Day', true FROM calendar_years
)
