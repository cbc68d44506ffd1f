SELECT file_name, header_ok, count(line_no) AS data_lines,
    count(*) FILTER (status = 'ok') AS ok_lines, count(*) FILTER (status <> 'ok') AS rejected_lines,
    min(date) FILTER (status = 'ok') AS start_date, max(date) FILTER (status = 'ok') AS end_date
FROM headers LEFT JOIN export_lines USING (file_name)
GROUP BY ALL
