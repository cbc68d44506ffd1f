SELECT date, adunit, day, hour, '| ' || array_to_string(codes, ' ') AS example,
    outside_action AS action, outside_upr AS upr,
    CASE WHEN choices = 0 THEN 'missing' WHEN choices > 1 THEN 'conflicting'
        WHEN outside_upr IS NULL THEN 'unknown' END AS problem
FROM priced JOIN answers USING (date, adunit, day, hour)
