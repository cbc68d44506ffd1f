SELECT start_date, end_date, adunit,
    list_transform(floors, lambda d: list_transform(d, lambda x: CASE WHEN isfinite(x) THEN x END))
        AS floors
FROM published_schedules
QUALIFY row_number() OVER (
    PARTITION BY start_date, end_date, adunit ORDER BY published_at DESC, schedule_id DESC) = 1
