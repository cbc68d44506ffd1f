SELECT * FROM earlier_rows
