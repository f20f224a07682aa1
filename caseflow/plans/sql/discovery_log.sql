SELECT line_no, case_id, activity, start_ts, end_ts, seq FROM discovery_seq
