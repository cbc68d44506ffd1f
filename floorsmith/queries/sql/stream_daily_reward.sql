SELECT adunit, date, count(*) FILTER (on_time) AS on_time_rows,
    count(*) FILTER (NOT on_time) AS late_rows,
    avg(yield * fill_rate) FILTER (on_time) AS mean_reward,
    avg(fill_rate) FILTER (on_time) AS mean_fill_rate
FROM (
    SELECT *, delivered_at <= date + INTERVAL 72 HOURS AS on_time
    FROM well_formed WHERE source = 'new_feedback'
)
GROUP BY ALL
