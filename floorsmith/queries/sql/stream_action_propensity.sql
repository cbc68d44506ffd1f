SELECT adunit, day, hour, is_holiday, upr, count(*) AS action_rows,
    (sum(count(*)) OVER (PARTITION BY adunit, day, hour, is_holiday))::BIGINT AS context_rows,
    action_rows / context_rows AS action_probability, avg(yield * fill_rate) AS mean_reward
FROM (
    SELECT * REPLACE ((isodow(date) - 1)::INT AS day),
        (date IN (SELECT date FROM calendar))::INT AS is_holiday
    FROM parsed WHERE source = 'new_feedback' AND COLUMNS(* EXCLUDE (day)) IS NOT NULL
)
GROUP BY adunit, day, hour, is_holiday, upr
