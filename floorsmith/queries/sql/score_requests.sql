SELECT date, adunit, day, hour, is_holiday, picked_action AS action, pick AS upr, predicted_cost
FROM priced
