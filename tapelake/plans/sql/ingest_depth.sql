SELECT * REPLACE (price::DOUBLE AS price, qty::DOUBLE AS qty) FROM raw_levels
