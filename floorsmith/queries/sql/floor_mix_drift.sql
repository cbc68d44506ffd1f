WITH floors AS (
    SELECT adunit, upr, count(*) FILTER (NOT is_new) AS before, count(*) FILTER (is_new) AS after,
        sum(yield * fill_rate) FILTER (NOT is_new) AS earned_before,
        sum(yield * fill_rate) FILTER (is_new) AS earned_after
    FROM (
        SELECT *, false AS is_new FROM earlier_rows
        UNION ALL SELECT *, true FROM (SELECT * FROM new_rows EXCEPT SELECT * FROM earlier_rows)
    )
    GROUP BY ALL
)
SELECT adunit, sum(before)::BIGINT AS earlier_rows, sum(after)::BIGINT AS new_rows,
    sum(earned_before) / sum(before) AS earlier_reward, sum(earned_after) / sum(after) AS new_reward,
    sum(gap) / 2 AS floor_distance
FROM (
    SELECT *, abs(before / nullif(sum(before) OVER unit, 0) - after / nullif(sum(after) OVER unit, 0))
        AS gap
    FROM floors WINDOW unit AS (PARTITION BY adunit)
)
GROUP BY adunit
