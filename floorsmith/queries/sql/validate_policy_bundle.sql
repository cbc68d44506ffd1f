WITH expected AS (
    SELECT feature, code FROM feature_vocab
    UNION
    SELECT feature, unnest(range(size))::INT
    FROM (VALUES ('intercept', 1), ('day', 7), ('hour', 24), ('is_holiday', 2), ('is_weekend', 2))
        AS fixed(feature, size)
)
SELECT 'unknown_action' AS problem, action, NULL::VARCHAR AS feature, NULL::INT AS code,
    count(*) AS weights
FROM policy_weights ANTI JOIN action_vocab USING (action) GROUP BY action
UNION ALL
SELECT 'no_intercept', action, NULL, NULL, count(weight)
FROM action_vocab LEFT JOIN policy_weights USING (action)
GROUP BY action HAVING count(*) FILTER (feature = 'intercept' AND code = 0) = 0
UNION ALL
SELECT 'unknown_code', NULL, feature, code, count(*)
FROM policy_weights ANTI JOIN expected USING (feature, code) GROUP BY feature, code
UNION ALL
SELECT 'unweighted_code', NULL, feature, code, 0
FROM expected ANTI JOIN policy_weights USING (feature, code)
