SELECT n_train, n_val,
       CASE WHEN n_val > 0 THEN mae END AS mae,
       CASE WHEN n_val > 0 AND sst > 0 THEN 1 - sse / sst END AS r2
FROM (SELECT (SELECT count(*) FROM labelled WHERE NOT is_validation) AS n_train,
             (SELECT count(*) FROM labelled WHERE is_validation) AS n_val,
             avg(abs(y - p)) AS mae, sum((y - p) * (y - p)) AS sse, sum((y - mv) * (y - mv)) AS sst
      FROM (SELECT encounter_duration_minutes AS y,
                   (SELECT avg(encounter_duration_minutes) FROM labelled WHERE NOT is_validation) AS p,
                   (SELECT avg(encounter_duration_minutes) FROM labelled WHERE is_validation) AS mv
            FROM labelled WHERE is_validation))
