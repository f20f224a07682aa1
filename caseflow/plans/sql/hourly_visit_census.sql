-- Each hour is compared with every visit; the job reaches the same figures by running totals.
SELECT hours.h AS hour_start,
       count(*) FILTER (visit_start >= h AND visit_start < h + INTERVAL 1 HOUR) AS arrivals,
       count(*) FILTER (visit_end >= h AND visit_end < h + INTERVAL 1 HOUR) AS departures,
       count(*) FILTER (visit_start < h AND visit_end >= h) AS present_at_start,
       coalesce(sum(greatest(0, epoch_us(least(visit_end, h + INTERVAL 1 HOUR)) - epoch_us(greatest(visit_start, h)))), 0) / 3600000000.0 AS mean_present
FROM (
  SELECT unnest(generate_series(date_trunc('hour', min(visit_start)), date_trunc('hour', max(visit_end)), INTERVAL 1 HOUR)) AS h
  FROM visit_case_summary
) AS hours, visit_case_summary
GROUP BY hours.h
