SELECT date, count(*) AS requests, count(DISTINCT adunit) AS adunits FROM request_rows GROUP BY date
