WITH dated AS (SELECT *, date_trunc('week', date)::DATE AS week_start FROM training),
lookups AS (
    SELECT weeks.week_start, adunit, day, hour, upr AS pick
    FROM (SELECT DISTINCT week_start FROM dated) AS weeks
    JOIN training ON training.date < weeks.week_start
    GROUP BY weeks.week_start, adunit, day, hour, is_holiday, upr
    QUALIFY row_number() OVER (PARTITION BY weeks.week_start, adunit, day, hour
        ORDER BY is_holiday, sum(cost_units) / count(*), upr) = 1
)
SELECT week_start, count(*) AS examples, count(pick) AS covered,
    count(*) FILTER (pick = upr) AS matches, avg(reward) FILTER (pick IS NOT NULL) AS covered_reward,
    avg(reward) FILTER (pick = upr) AS matched_reward
FROM dated LEFT JOIN lookups USING (week_start, adunit, day, hour)
GROUP BY week_start
