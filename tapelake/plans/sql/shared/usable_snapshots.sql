-- Per symbol and time, the last snapshot with a positive first price on both sides.
SELECT snapshot_id, symbol, ts, best_bid, best_ask FROM judged_snapshots
WHERE best_bid > 0 AND best_ask > 0
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY snapshot_id DESC) = 1
