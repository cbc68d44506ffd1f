SELECT day, hour, is_holiday, is_weekend, page_type, ad_position, place, scores.upr,
    score AS predicted_cost, round(score - priced.predicted_cost, 9) AS margin, count(*) AS requests
FROM priced JOIN scores USING (codes)
WHERE place <= 3
GROUP BY ALL
