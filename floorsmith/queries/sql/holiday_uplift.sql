SELECT date, page_text AS page_type, count(*) AS examples, avg(reward) AS holiday_reward,
    avg(baseline) AS baseline_reward,
    CASE WHEN baseline_reward > 0 THEN holiday_reward / baseline_reward END AS ratio
FROM training JOIN (
    SELECT adunit, day, hour, avg(reward) AS baseline FROM training WHERE is_holiday = 0 GROUP BY ALL
) USING (adunit, day, hour)
WHERE is_holiday = 1
GROUP BY date, page_text
