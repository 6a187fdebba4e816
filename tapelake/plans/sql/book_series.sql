SELECT symbol, tick_size, ts, imbalance, bid_cum_usd_5 AS bid_depth_5, ask_cum_usd_5 AS ask_depth_5,
       bid_cum_usd_5 + ask_cum_usd_5 AS liquidity_5, bid_cum_usd_15 + ask_cum_usd_15 AS liquidity_15
FROM current_books
