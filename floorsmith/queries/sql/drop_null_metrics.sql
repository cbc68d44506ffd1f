SELECT * EXCLUDE (source, delivered_at)
FROM parsed WHERE source = 'floor_feedback' AND yield IS NOT NULL AND fill_rate IS NOT NULL
