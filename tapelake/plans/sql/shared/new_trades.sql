-- Fetched trades above every stored id of their symbol.
SELECT * FROM fetched_trades f
WHERE coalesce(agg_trade_id > (SELECT max(agg_trade_id) FROM trades t WHERE t.symbol = f.symbol), true)
