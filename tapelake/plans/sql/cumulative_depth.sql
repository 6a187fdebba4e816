SELECT * FROM ladder_levels
