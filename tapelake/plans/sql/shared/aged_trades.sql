-- Current trades that have a time, with their age: 1 for a symbol's newest.
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, agg_trade_id DESC) AS age
FROM current_trades WHERE ts IS NOT NULL
