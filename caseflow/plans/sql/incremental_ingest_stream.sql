SELECT * FROM clean_log
