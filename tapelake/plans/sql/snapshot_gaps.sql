SELECT symbol, lag(ts) OVER (PARTITION BY symbol ORDER BY ts) AS gap_start, ts AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT symbol, ts FROM order_books)
QUALIFY gap_seconds > 45
