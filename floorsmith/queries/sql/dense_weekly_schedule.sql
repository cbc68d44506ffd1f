WITH days AS (
    SELECT u.adunit, d, list(s.upr ORDER BY h) AS hours
    FROM (SELECT DISTINCT adunit, d, h FROM slots, range(7) AS days(d), range(24) AS hours(h)) AS u
    LEFT JOIN slots AS s ON s.adunit = u.adunit AND s.day = d AND s.hour = h
    GROUP BY ALL
),
moves AS (
    SELECT adunit,
        dense_rank() OVER (PARTITION BY adunit ORDER BY day) - 1 <> day
        OR row_number() OVER (PARTITION BY adunit, day ORDER BY hour) - 1 <> hour AS shifted
    FROM slots
)
SELECT adunit, floors, filled_slots, shifted_slots
FROM (SELECT adunit, list(hours ORDER BY d) AS floors FROM days GROUP BY adunit)
JOIN (
    SELECT adunit, count(*)::INT AS filled_slots, (count(*) FILTER (shifted))::INT AS shifted_slots
    FROM moves GROUP BY adunit
) USING (adunit)
