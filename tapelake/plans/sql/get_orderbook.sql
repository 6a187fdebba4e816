WITH aged AS (
    SELECT symbol, ts, tick_size, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tick_size DESC) AS age
    FROM current_books
), kept AS (
    SELECT request_id, b.symbol, b.ts, b.tick_size
    FROM read_requests r JOIN aged b
      ON b.symbol = r.symbol AND ts BETWEEN coalesce(start_time, '-infinity') AND coalesce(end_time, 'infinity')
    WHERE endpoint = 'orderbook' AND coalesce(row_limit, 100) BETWEEN 1 AND 10000 AND coalesce(row_offset, 0) >= 0
      AND coalesce(r.tick_size = b.tick_size, true)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY if(coalesce(from_tail, true), age, -age))
        - coalesce(row_offset, 0) BETWEEN 1 AND coalesce(row_limit, 100)
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY ts, tick_size) AS position,
       ts, symbol, tick_size, best_bid, best_ask, spread, spread_pct, imbalance, depth_ratio,
       coalesce(COLUMNS('^(bid|ask)_'), 0)
FROM kept JOIN current_books USING (symbol, ts, tick_size)
