WITH links AS (
    SELECT schedule_id, adunit,
        lag(schedule_id) OVER (PARTITION BY adunit ORDER BY published_at, schedule_id) AS previous_id
    FROM published_schedules
),
positions AS (
    SELECT schedule_id, upr, old_upr
    FROM schedule_entries FULL JOIN (
        SELECT links.schedule_id, day, hour, upr AS old_upr
        FROM links JOIN schedule_entries AS e ON e.schedule_id = previous_id
    ) USING (schedule_id, day, hour)
)
SELECT schedule_id, adunit, previous_id,
    (count(*) FILTER (upr > old_upr))::INT AS raised,
    (count(*) FILTER (upr < old_upr))::INT AS lowered,
    (count(*) FILTER (upr = old_upr))::INT AS unchanged,
    (count(upr) FILTER (old_upr IS NULL))::INT AS added,
    (count(old_upr) FILTER (upr IS NULL))::INT AS removed,
    max(abs(upr - old_upr)) AS max_change
FROM links LEFT JOIN positions USING (schedule_id)
GROUP BY ALL
