SELECT adunit, count(*) AS examples, count(*) FILTER (upr = pick) AS matches,
    avg(reward) AS logged_reward, avg(-predicted_cost) AS direct,
    direct + avg(CASE WHEN upr = pick THEN (reward + predicted_cost) / action_probability ELSE 0 END)
        AS doubly_robust
FROM training LEFT JOIN picks USING (codes)
GROUP BY adunit
