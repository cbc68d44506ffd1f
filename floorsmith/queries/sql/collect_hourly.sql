SELECT * FROM daily_floors
