SELECT line_no, 'time_of_day' AS dimension, time_of_day AS segment, waiting_min FROM waiting_transitions
UNION ALL
SELECT line_no, 'weekend', CASE WHEN is_weekend THEN 'weekend' ELSE 'weekday' END, waiting_min FROM waiting_transitions
UNION ALL
SELECT line_no, 'day_type', day_type, waiting_min FROM waiting_transitions
