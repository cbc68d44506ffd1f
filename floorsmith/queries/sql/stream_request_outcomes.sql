SELECT DISTINCT date, adunit, day, hour, f.upr, f.yield, f.fill_rate, pick AS recommended_upr,
    f.upr = pick AS followed, f.yield * f.fill_rate AS reward
FROM well_formed AS f JOIN priced USING (date, adunit, day, hour)
WHERE delivered_at BETWEEN date + to_hours(hour) AND date + to_hours(hour + 72)
