SELECT line_no, start_ts, end_ts FROM parsed_lines
