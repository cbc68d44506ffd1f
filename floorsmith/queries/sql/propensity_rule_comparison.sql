WITH counts AS (
    SELECT adunit, day, hour, (date IN (SELECT date FROM calendar))::INT AS is_holiday, upr,
        count(*) FILTER (is_first) AS first_rows, count(*) FILTER (NOT is_first) AS retrain_rows
    FROM (
        SELECT *, true AS is_first FROM first_training_rows
        UNION ALL SELECT *, false FROM earlier_rows
    )
    GROUP BY 1, 2, 3, 4, 5
)
SELECT *, nullif(first_rows, 0) / sum(first_rows) OVER context AS first_probability,
    nullif(retrain_rows, 0) / sum(retrain_rows) OVER context AS retrain_probability
FROM counts WINDOW context AS (PARTITION BY adunit, day, hour, is_holiday)
