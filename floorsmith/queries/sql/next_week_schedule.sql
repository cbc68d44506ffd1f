SELECT date, adunit, day, hour, is_holiday, pick AS upr, predicted_cost
FROM encoded LEFT JOIN picks USING (codes) WHERE kind = 'coming'
