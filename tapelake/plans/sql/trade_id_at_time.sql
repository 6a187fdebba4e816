SELECT * FROM requested_id_ranges
