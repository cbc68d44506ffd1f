SELECT row_number() OVER (ORDER BY adunit, day, hour, date, upr, yield, fill_rate)::INT AS position,
    *
FROM earlier_rows QUALIFY position <= 10
