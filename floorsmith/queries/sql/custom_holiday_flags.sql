WITH stacked AS (
    SELECT date, holiday FROM calendar
    UNION
    SELECT try_cast(date AS DATE), holiday
    FROM extra_holidays WHERE regexp_full_match(date, ' *\d{4}-\d\d-\d\d *')
),
named AS (
    SELECT date, true AS listed, list(holiday ORDER BY holiday) FILTER (holiday IS NOT NULL) AS names
    FROM stacked GROUP BY date
)
SELECT date, adunit, day, hour, (listed IS NOT NULL)::INT AS is_holiday,
    (day >= 5)::INT AS is_weekend, coalesce(names, []) AS holidays
FROM request_rows LEFT JOIN named USING (date)
