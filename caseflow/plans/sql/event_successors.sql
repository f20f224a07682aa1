SELECT line_no, case_id, activity, start_ts, end_ts, seq, next_activity, next_start FROM discovery_seq
