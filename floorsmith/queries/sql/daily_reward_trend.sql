SELECT adunit, date, count(*) AS examples, avg(upr) AS mean_upr, avg(reward) AS mean_reward,
    any_value(rows_before) AS prior_examples, any_value(reward_before) AS prior_reward,
    CASE WHEN prior_reward > 0 THEN mean_reward / prior_reward END AS ratio
FROM (
    SELECT *, count(*) OVER before AS rows_before, avg(reward) OVER before AS reward_before
    FROM training
    WINDOW before AS (PARTITION BY adunit ORDER BY date - DATE '1970-01-01'
        RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
GROUP BY adunit, date
