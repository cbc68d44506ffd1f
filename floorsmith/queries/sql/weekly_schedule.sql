SELECT adunit, list(floors ORDER BY day) AS floors,
    (SELECT min(date) FROM parsed WHERE source = 'floor_requests') AS start_date,
    (SELECT max(date) FROM parsed WHERE source = 'floor_requests') AS end_date
FROM daily_floors GROUP BY adunit
