SELECT * FROM last_hour_trend
