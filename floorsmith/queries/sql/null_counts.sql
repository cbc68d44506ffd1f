WITH blank AS (
    UNPIVOT (SELECT count(*) - count(nullif(COLUMNS(*), '')) FROM floor_feedback)
    ON COLUMNS(*) INTO NAME column_name VALUE missing
),
unusable AS (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM parsed WHERE source = 'floor_feedback'
    ) ON COLUMNS(*) INTO NAME column_name VALUE bad
),
unusable_with_metrics AS (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM parsed
        WHERE source = 'floor_feedback' AND yield IS NOT NULL AND fill_rate IS NOT NULL
    ) ON COLUMNS(*) INTO NAME column_name VALUE bad_after_filter
)
SELECT column_name, missing, bad - missing AS malformed, bad_after_filter
FROM blank JOIN unusable USING (column_name) JOIN unusable_with_metrics USING (column_name)
