SELECT * FROM wait_summary_day_night
