-- One uncrossed book row per snapshot, with its mid price.
SELECT *, (best_bid + best_ask) / 2 AS mid FROM order_books
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY tick_size, write_seq DESC) = 1
    AND best_bid > 0 AND best_ask >= best_bid
