SELECT * FROM store_gaps
