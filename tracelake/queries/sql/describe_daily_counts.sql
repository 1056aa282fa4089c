SELECT * FROM daily_statistics
