-- The keys of both stores' current rows.
SELECT 'trades' AS data_type, symbol, write_seq, ts, agg_trade_id FROM current_trades
UNION ALL BY NAME
SELECT 'orderbook' AS data_type, symbol, write_seq, ts, tick_size FROM current_books
