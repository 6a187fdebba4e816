-- The last write of every trade.
SELECT * FROM trades
QUALIFY row_number() OVER (PARTITION BY symbol, agg_trade_id ORDER BY write_seq DESC) = 1
