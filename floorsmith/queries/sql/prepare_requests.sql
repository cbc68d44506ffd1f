SELECT date, adunit, day, hour, is_holiday, is_weekend, page_type, ad_position
FROM encoded WHERE kind = 'request'
