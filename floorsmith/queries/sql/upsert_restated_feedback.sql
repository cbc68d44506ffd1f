SELECT DISTINCT date, adunit, day, hour, upr, yield, fill_rate, delivered_at
FROM well_formed
QUALIFY rank() OVER (PARTITION BY date, adunit, hour, upr ORDER BY delivered_at DESC NULLS LAST) = 1
