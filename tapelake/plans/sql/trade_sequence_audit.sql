SELECT t.symbol, t.agg_trade_id, t.first_trade_id > t.last_trade_id AS fills_inverted,
       coalesce(t.first_trade_id <> p.last_trade_id + 1, false) AS fills_broken,
       coalesce(t.ts < p.ts, false) AS time_reversed
FROM current_trades t
LEFT JOIN current_trades p ON p.symbol = t.symbol AND p.agg_trade_id = t.agg_trade_id - 1 AND p.agg_trade_id > 0
WHERE t.agg_trade_id > 0 AND (fills_inverted OR fills_broken OR time_reversed)
