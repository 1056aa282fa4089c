SELECT * FROM daily_incidents ORDER BY date DESC
