SELECT symbol, tick_size, count(*) AS book_count, avg(imbalance) AS avg_imbalance, avg(spread) AS avg_spread,
       avg(bid_cum_usd_5 + ask_cum_usd_5) AS avg_liquidity_5
FROM (SELECT * FROM current_books QUALIFY row_number() OVER (PARTITION BY symbol, tick_size ORDER BY ts DESC) <= 100)
GROUP BY ALL
