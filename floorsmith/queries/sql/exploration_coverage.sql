SELECT adunit, count(*) AS examples, count(DISTINCT (day, hour, is_holiday)) AS contexts,
    count(DISTINCT (day, hour, is_holiday)) FILTER (action_probability = 1) AS single_floor_contexts,
    count(DISTINCT upr) AS floors, min(action_probability) AS min_probability,
    sum(1 / action_probability) ** 2 / sum((1 / action_probability) ** 2) AS effective_examples
FROM training GROUP BY adunit
