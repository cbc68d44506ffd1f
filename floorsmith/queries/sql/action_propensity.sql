SELECT date, adunit, day, hour, upr, yield, fill_rate, is_holiday, action_rows, context_rows,
    action_probability
FROM training
