WITH in_force AS (
    SELECT r.*, schedule_id, floors[r.day + 1][r.hour + 1] AS scheduled
    FROM (SELECT *, row_number() OVER () AS row_no FROM all_rows) AS r
    LEFT JOIN published_schedules AS s ON s.adunit = r.adunit
        AND r.date BETWEEN start_date AND end_date AND published_at <= r.date + to_hours(r.hour)
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY published_at DESC, schedule_id DESC) = 1
)
SELECT adunit,
    CASE WHEN schedule_id IS NULL THEN 'no_schedule'
        WHEN scheduled IS NULL OR NOT isfinite(scheduled) THEN 'no_slot'
        WHEN scheduled = upr THEN 'followed' ELSE 'deviated' END AS status,
    count(*) AS examples, avg(yield * fill_rate) AS mean_reward
FROM in_force GROUP BY ALL
