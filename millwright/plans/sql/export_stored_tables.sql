SELECT * FROM stored_columns
