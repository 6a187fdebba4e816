-- Current trades that break no rule.
SELECT * FROM current_trades
WHERE ts IS NOT NULL AND symbol <> '' AND agg_trade_id > 0
  AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0
