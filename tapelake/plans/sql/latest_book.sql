SELECT ts, symbol, tick_size, best_bid, best_ask, spread, spread_pct, imbalance, depth_ratio,
       COLUMNS('^(bid|ask)_(price|qty|cum_usd)_[1-3]$')
FROM current_books
QUALIFY ts = max(ts) OVER (PARTITION BY symbol, tick_size)
