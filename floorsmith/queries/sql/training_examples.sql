SELECT printf('%d:%.4f:%d.%012d | %s', action, cost, (units // 1000000000000)::BIGINT,
    (units % 1000000000000)::BIGINT, array_to_string(codes, ' ')) AS example
FROM (
    SELECT *, (action_rows::HUGEINT * 2000000000000 + context_rows) // (2 * context_rows) AS units
    FROM training
)
