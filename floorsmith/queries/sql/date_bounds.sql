SELECT min(date) AS start_date, max(date) AS end_date FROM parsed WHERE source <> 'floor_requests'
