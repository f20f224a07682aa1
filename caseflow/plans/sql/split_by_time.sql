SELECT case_id, encounter_start,
       coalesce(encounter_start > (
         SELECT min(t) FROM (SELECT encounter_start AS t,
                                    count(*) OVER (ORDER BY encounter_start RANGE UNBOUNDED PRECEDING) AS c
                             FROM case_summary)
         WHERE c >= ceil(0.8 * (SELECT count(*) FROM case_summary) - 1e-9)), false) AS is_validation
FROM case_summary
