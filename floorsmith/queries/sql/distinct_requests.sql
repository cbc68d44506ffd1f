SELECT * FROM request_rows
