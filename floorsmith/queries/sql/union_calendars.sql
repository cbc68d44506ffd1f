SELECT date, holiday, coalesce(n, 0) AS feedback_rows
FROM (
    SELECT date, holiday FROM calendar
    UNION ALL
    SELECT try_cast(date AS DATE), holiday
    FROM extra_holidays WHERE regexp_full_match(date, ' *\d{4}-\d\d-\d\d *')
)
LEFT JOIN (SELECT date, count(*) AS n FROM parsed WHERE source = 'floor_feedback' GROUP BY date)
    USING (date)
WHERE date IS NOT NULL
