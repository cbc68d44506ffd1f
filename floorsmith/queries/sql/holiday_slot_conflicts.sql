SELECT p.date, p.adunit, p.day, p.hour, p.pick AS holiday_upr, s.upr AS scheduled_upr,
    round(scores.score - p.predicted_cost, 9) AS predicted_loss
FROM priced AS p
JOIN slots AS s USING (adunit, day, hour)
JOIN scores ON scores.codes = p.codes AND scores.upr = s.upr
WHERE p.is_holiday = 1 AND s.is_holiday = 0 AND s.upr <> p.pick
