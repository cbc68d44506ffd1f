SELECT date, adunit, day, hour, upr, yield, fill_rate,
    CASE WHEN count(*) = 2 THEN 'both' ELSE min(side) END AS origin
FROM (SELECT *, 'earlier' AS side FROM earlier_rows UNION ALL SELECT *, 'new' FROM new_rows)
GROUP BY ALL
