SELECT feature, value, (row_number() OVER (PARTITION BY feature ORDER BY value) - 1)::INT AS code
FROM (
    SELECT 'page_type' AS feature, page_text AS value FROM training
    UNION SELECT 'ad_position', position_text FROM training
)
WHERE value IS NOT NULL
