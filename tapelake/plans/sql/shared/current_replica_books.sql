-- The last write of every book row at the second site.
SELECT * FROM replica_books
QUALIFY row_number() OVER (PARTITION BY symbol, ts, tick_size ORDER BY write_seq DESC) = 1
