SELECT timeframe, symbol, time_bucket(width, ts) AS ts,
       first(price ORDER BY t.ts, agg_trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY t.ts, agg_trade_id) AS close, sum(quantity) AS volume
FROM clean_trades t JOIN standard_timeframes ON true
GROUP BY 1, 2, 3
