SELECT * FROM new_rows EXCEPT SELECT * FROM earlier_rows
