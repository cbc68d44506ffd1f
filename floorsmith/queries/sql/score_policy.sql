SELECT day, hour, is_holiday, is_weekend, page_type, ad_position, count(*) AS requests,
    picked_action AS action, pick AS upr, predicted_cost
FROM priced GROUP BY ALL
