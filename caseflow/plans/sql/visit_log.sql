SELECT event_seq, case_id, activity, start_ts, end_ts, seq FROM visit_seq
