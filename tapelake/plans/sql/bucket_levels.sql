SELECT symbol, ts, tick_size, side, bucket::DOUBLE AS price, total::DOUBLE AS qty FROM price_buckets
