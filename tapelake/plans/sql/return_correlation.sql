SELECT * FROM symbol_pairs
