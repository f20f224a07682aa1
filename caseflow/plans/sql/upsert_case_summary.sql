SELECT * FROM case_summary
