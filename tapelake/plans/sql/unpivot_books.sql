SELECT * FROM stored_levels
