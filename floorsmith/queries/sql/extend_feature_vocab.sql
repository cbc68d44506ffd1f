WITH logged AS (
    SELECT feature, value, count(*) AS logged_rows,
        (row_number() OVER (PARTITION BY feature ORDER BY value) - 1)::INT AS refit_code
    FROM (
        SELECT unnest(['page_type', 'ad_position']) AS feature,
            unnest([page_text, position_text]) AS value
        FROM all_rows JOIN placements USING (adunit)
    )
    WHERE value IS NOT NULL GROUP BY feature, value
)
SELECT feature, value,
    coalesce(v.code, coalesce(max(v.code) OVER (PARTITION BY feature), -1)
        + row_number() OVER (PARTITION BY feature, v.code ORDER BY value))::INT AS code,
    v.code IS NULL AS is_new, coalesce(logged_rows, 0) AS examples, refit_code
FROM feature_vocab AS v FULL JOIN logged USING (feature, value)
