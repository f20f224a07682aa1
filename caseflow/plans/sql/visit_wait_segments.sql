SELECT event_seq, 'time_of_day' AS dimension, time_of_day AS segment, waiting_min FROM visit_transitions
UNION ALL
SELECT event_seq, 'weekend', CASE WHEN is_weekend THEN 'weekend' ELSE 'weekday' END, waiting_min FROM visit_transitions
UNION ALL
SELECT event_seq, 'day_type', day_type, waiting_min FROM visit_transitions
