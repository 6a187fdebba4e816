SELECT ts, symbol, tick_size, best_bid, best_ask, spread, spread_pct, imbalance, depth_ratio,
       COLUMNS('^(bid|ask)_(price|qty)_[1-5]$')
FROM current_books
