SELECT v.action, v.upr, count(adunit) AS requests, count(DISTINCT adunit) AS adunits,
    count(adunit) / (SELECT nullif(count(*), 0) FROM priced) AS share
FROM action_vocab AS v LEFT JOIN priced ON picked_action = v.action
GROUP BY v.action, v.upr
