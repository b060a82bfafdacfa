SELECT * FROM daily_activity
