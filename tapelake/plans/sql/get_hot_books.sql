SELECT ts, symbol, tick_size, best_bid, best_ask, spread, spread_pct, imbalance, depth_ratio,
       coalesce(COLUMNS('^(bid|ask)_.*_[1-5]$'), 0)
FROM current_books
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tick_size DESC) <= 1024
