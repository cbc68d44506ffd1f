SELECT adunit, list(floors ORDER BY day) AS floors FROM daily_floors GROUP BY adunit
