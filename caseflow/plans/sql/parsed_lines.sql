-- Every raw line with start and stop parsed by the timestamp rule (naive UTC timestamps).
SELECT *,
  CASE WHEN regexp_matches("start", '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
       THEN timezone('UTC', try_cast(CASE WHEN regexp_matches("start", '(Z|[+-]\d{2}:\d{2})$') THEN "start"
                                          ELSE "start" || '+00:00' END AS TIMESTAMPTZ)) END AS start_ts,
  CASE WHEN regexp_matches("stop", '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
       THEN timezone('UTC', try_cast(CASE WHEN regexp_matches("stop", '(Z|[+-]\d{2}:\d{2})$') THEN "stop"
                                          ELSE "stop" || '+00:00' END AS TIMESTAMPTZ)) END AS end_ts
FROM procedure_log
