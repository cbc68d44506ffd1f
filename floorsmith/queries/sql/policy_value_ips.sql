SELECT page_text AS page_type, count(*) AS examples, count(*) FILTER (upr = pick) AS matches,
    avg(reward) AS logged_reward,
    avg(CASE WHEN upr = pick THEN reward / action_probability ELSE 0 END) AS ips,
    sum(reward / action_probability) FILTER (upr = pick)
        / sum(1 / action_probability) FILTER (upr = pick) AS snips,
    avg(CASE WHEN upr = pick THEN 1 / action_probability ELSE 0 END) AS support,
    0.4 * ips + 0.6 / any_value(floor_count)
        * avg(CASE WHEN is_offered THEN reward / action_probability ELSE 0 END) AS exploring_ips
FROM (
    SELECT *, upr IN (SELECT upr FROM action_vocab) AS is_offered,
        (SELECT count(*) FROM action_vocab) AS floor_count
    FROM training LEFT JOIN picks USING (codes)
)
GROUP BY page_text
