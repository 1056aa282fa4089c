SELECT * FROM daily_incidents
