SELECT page_text AS page_type, position_text AS ad_position, upr, count(*) AS examples,
    avg(yield) AS mean_yield, avg(fill_rate) AS mean_fill_rate, avg(reward) AS mean_reward,
    median(reward) AS median_reward
FROM training GROUP BY page_text, position_text, upr
