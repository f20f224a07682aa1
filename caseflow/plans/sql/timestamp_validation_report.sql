SELECT 'start' AS field,
       count(*) FILTER (WHERE "start" IS NULL) AS n_null,
       count(*) FILTER (WHERE "start" IS NOT NULL AND start_ts IS NULL) AS n_unparsable,
       count(start_ts) AS n_parsed
FROM parsed_lines
UNION ALL
SELECT 'stop',
       count(*) FILTER (WHERE "stop" IS NULL),
       count(*) FILTER (WHERE "stop" IS NOT NULL AND end_ts IS NULL),
       count(end_ts)
FROM parsed_lines
