SELECT adunit, count(*) AS examples, sum(reward) AS earned, sum(best_mean) AS hindsight,
    CASE WHEN hindsight > 0 THEN earned / hindsight END AS captured_share
FROM (
    SELECT *, max(mean) OVER (PARTITION BY adunit, day, hour, is_holiday) AS best_mean
    FROM (
        SELECT *, avg(reward) OVER (PARTITION BY adunit, day, hour, is_holiday, upr) AS mean
        FROM training
    )
)
GROUP BY adunit
