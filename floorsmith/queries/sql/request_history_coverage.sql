SELECT date, adunit, day, hour, pick AS upr, coalesce(a.n, 0) AS adunit_rows,
    coalesce(c.n, 0) AS context_rows, coalesce(f.n, 0) AS floor_rows,
    CASE WHEN f.n > 0 THEN 'floor' WHEN c.n > 0 THEN 'context' WHEN a.n > 0 THEN 'adunit'
        ELSE 'none' END AS evidence
FROM priced
LEFT JOIN (SELECT adunit, count(*) AS n FROM training GROUP BY ALL) AS a USING (adunit)
LEFT JOIN (SELECT adunit, day, hour, is_holiday, count(*) AS n FROM training GROUP BY ALL) AS c
    USING (adunit, day, hour, is_holiday)
LEFT JOIN (
    SELECT adunit, day, hour, is_holiday, upr AS pick, count(*) AS n FROM training GROUP BY ALL
) AS f USING (adunit, day, hour, is_holiday, pick)
