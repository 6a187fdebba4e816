-- The hourly candles that hold a clean trade.
SELECT symbol, date_trunc('hour', ts) AS ts,
       first(price ORDER BY t.ts, agg_trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY t.ts, agg_trade_id) AS close, sum(quantity) AS volume
FROM clean_trades t GROUP BY 1, 2
