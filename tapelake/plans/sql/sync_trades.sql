SELECT symbol, max(r.ts) AS cursor_time, count(c.agg_trade_id) AS synced_rows, count(*) AS target_rows,
       max(if(c.agg_trade_id IS NULL, r.ts, c.ts)) AS latest_time
FROM current_replica_trades r FULL JOIN unsynced_trades c USING (symbol, agg_trade_id)
GROUP BY symbol
