SELECT adunit, list(floors ORDER BY day) AS floors, sum(outside)::INT AS outside_slots,
    sum(len(floors) - outside)::INT AS fallback_slots,
    (
        SELECT 'outside_floors_' || min(date) || '_' || max(date) || '.json'
        FROM parsed WHERE source = 'floor_requests'
    ) AS file_name
FROM (
    SELECT adunit, day, list(chosen ORDER BY hour) AS floors, count(outside_upr) AS outside
    FROM (
        SELECT adunit, day, hour, outside_upr, coalesce(outside_upr, pick) AS chosen
        FROM priced JOIN answers USING (date, adunit, day, hour)
        QUALIFY row_number() OVER (
            PARTITION BY adunit, day, hour ORDER BY is_holiday, outside_upr IS NULL, chosen
        ) = 1
    )
    GROUP BY ALL
)
GROUP BY adunit
