SELECT upr, action AS old_action, new_action, coalesce(logged_rows, 0) AS examples,
    CASE WHEN action IS NULL THEN 'added' WHEN new_action IS NULL THEN 'retired'
        WHEN action = new_action THEN 'same' ELSE 'renumbered' END AS status
FROM action_vocab FULL JOIN (
    SELECT upr, row_number() OVER (ORDER BY upr) - 1 AS new_action, count(*) AS logged_rows
    FROM all_rows GROUP BY upr
) USING (upr)
