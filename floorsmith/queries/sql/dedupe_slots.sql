SELECT adunit, day, hour, upr FROM slots
