SELECT array_to_string([''] || pieces[1:depth], '/') AS node,
    date_trunc('month', date)::DATE AS month_start, depth, count(*) AS examples,
    count(DISTINCT adunit) AS adunits, sum(yield * fill_rate) AS total_reward, avg(upr) AS mean_upr
FROM (
    SELECT *, unnest(range(segments + 1))::INT AS depth
    FROM earlier_rows JOIN placements USING (adunit)
)
GROUP BY ALL
