SELECT variant, length, count(*) AS n_cases,
       count(*) / (SELECT count(DISTINCT case_id) FROM discovery_seq) AS share
FROM (SELECT case_id, list(activity ORDER BY seq) AS variant, CAST(count(*) AS INTEGER) AS length
      FROM discovery_seq GROUP BY case_id)
GROUP BY variant, length
