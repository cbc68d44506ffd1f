SELECT date, holiday, count(source) AS feedback_rows
FROM calendar LEFT JOIN (SELECT * FROM parsed WHERE source = 'floor_feedback') USING (date)
GROUP BY ALL
