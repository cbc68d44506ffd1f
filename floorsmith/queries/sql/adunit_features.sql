SELECT adunit, segments, page_text AS page_type, position_text AS ad_position,
    count(*) AS feedback_rows
FROM floor_feedback JOIN placements USING (adunit)
GROUP BY ALL
