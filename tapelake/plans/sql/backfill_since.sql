SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY agg_trade_id) AS position, f.*
FROM backfill_requests r JOIN fetched_trades f ON f.symbol = r.symbol AND f.ts >= r.start_time
WHERE end_time IS NULL
QUALIFY coalesce(max_trades, 0) <= 0 OR position <= max_trades
