WITH marked AS (
    SELECT *, 1 AS one,
        date IS NOT NULL AND adunit IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL
        AND (source = 'floor_requests' OR upr IS NOT NULL AND yield IS NOT NULL
            AND fill_rate IS NOT NULL) AS is_complete
    FROM parsed
)
SELECT source, raw_rows, incomplete_rows, raw_rows - incomplete_rows - clean_rows AS repeated_rows,
    clean_rows, start_date, end_date, adunits, floors
FROM (
    SELECT source, count(one) AS raw_rows, count(*) FILTER (NOT is_complete) AS incomplete_rows,
        count(DISTINCT (date, adunit, day, hour, upr, yield, fill_rate)) FILTER (is_complete)
            AS clean_rows,
        min(date) AS start_date, max(date) AS end_date,
        count(DISTINCT adunit) FILTER (is_complete) AS adunits,
        CASE WHEN source <> 'floor_requests' THEN count(DISTINCT upr) FILTER (is_complete) END
            AS floors
    FROM (VALUES ('floor_feedback'), ('new_feedback'), ('floor_requests')) AS sources(source)
    LEFT JOIN marked USING (source)
    GROUP BY source
)
