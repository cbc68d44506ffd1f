SELECT date, true_day, count(*) AS feedback_rows, count(*) - count(day) AS unusable_day,
    count(*) FILTER (day <> true_day) AS wrong_day,
    count(*) FILTER ((day = 6) <> (true_day = 6)) AS wrong_weekend
FROM (SELECT *, (isodow(date) - 1)::INT AS true_day FROM parsed)
WHERE source = 'floor_feedback' AND date IS NOT NULL
GROUP BY ALL
