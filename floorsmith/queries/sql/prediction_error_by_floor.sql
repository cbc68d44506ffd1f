SELECT upr, count(*) AS examples, avg(cost) AS mean_cost, avg(score) AS mean_predicted,
    avg(abs(score - cost)) AS mae, sqrt(avg((score - cost) ** 2)) AS rmse
FROM (SELECT * FROM encoded WHERE kind = 'new') LEFT JOIN scores USING (codes, upr)
GROUP BY upr
