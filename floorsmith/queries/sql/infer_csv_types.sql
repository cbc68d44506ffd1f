WITH cells AS (
    SELECT file_name, line_no, unnest(range(1, len(names) + 1))::INT AS position,
        unnest(names) AS column_name, unnest(fields) AS field
    FROM split_lines JOIN headers USING (file_name)
    WHERE len(fields) = len(names) AND text <> ''
),
tested AS (
    SELECT *, line_no > 1 AND field <> '' AS is_present, trim(field, ' ') AS bare,
        regexp_full_match(bare, '[+-]?\d+') AS is_integer,
        bare IN ('NaN', 'Infinity', '-Infinity')
        OR regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND coalesce(isfinite(try_cast(bare AS DOUBLE)), false) AS is_double
    FROM cells
)
SELECT file_name, position, column_name,
    CASE WHEN NOT bool_or(is_present) THEN 'empty'
        WHEN bool_and(is_integer) FILTER (is_present) THEN 'integer'
        WHEN bool_and(is_double) FILTER (is_present) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(*) FILTER (is_present) AS present,
    count(*) FILTER (line_no > 1 AND field = '') AS missing
FROM tested GROUP BY file_name, position, column_name
