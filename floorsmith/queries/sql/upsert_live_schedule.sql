WITH live AS (
    SELECT adunit, day, hour, upr AS previous_upr
    FROM schedule_entries JOIN (
        SELECT adunit, schedule_id FROM published_schedules
        QUALIFY row_number() OVER (
            PARTITION BY adunit ORDER BY published_at DESC, schedule_id DESC) = 1
    ) USING (schedule_id)
    WHERE day < 7 AND hour < 24
)
SELECT adunit, day, hour, coalesce(slots.upr, previous_upr) AS upr, previous_upr,
    CASE WHEN previous_upr IS NULL THEN 'inserted' WHEN slots.upr IS NULL THEN 'kept'
        WHEN slots.upr = previous_upr THEN 'unchanged' ELSE 'updated' END AS change
FROM live FULL JOIN slots USING (adunit, day, hour)
