SELECT date, adunit, day, hour, upr, yield, fill_rate, is_holiday, is_weekend, page_type,
    ad_position, reward, cost, action, action_probability
FROM training
