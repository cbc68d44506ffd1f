SELECT adunit, upr, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM parsed
WHERE source = 'floor_feedback' AND adunit IS NOT NULL AND upr IS NOT NULL
GROUP BY adunit, upr
QUALIFY 1000 * estimated_rows >= total_rows
