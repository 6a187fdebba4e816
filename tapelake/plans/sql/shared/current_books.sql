-- The last write of every book row.
SELECT * FROM order_books
QUALIFY row_number() OVER (PARTITION BY symbol, ts, tick_size ORDER BY write_seq DESC) = 1
