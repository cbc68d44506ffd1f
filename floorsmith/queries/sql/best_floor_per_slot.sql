SELECT adunit, day, hour, is_holiday, upr, sum(cost_units) / count(*) / 10000 AS mean_cost,
    count(*) AS examples, count(*) OVER (PARTITION BY adunit, day, hour, is_holiday) AS floors_tried
FROM training GROUP BY adunit, day, hour, is_holiday, upr
QUALIFY row_number() OVER (
    PARTITION BY adunit, day, hour ORDER BY is_holiday, sum(cost_units) / count(*), upr) = 1
