SELECT symbol, agg_trade_id, CASE
           WHEN s.write_seq IS NULL THEN 'extra'
           WHEN r.write_seq IS NULL THEN if(s.ts BETWEEN first_time AND last_time, 'missing', NULL)
           WHEN (s.ts, s.price, s.quantity, s.first_trade_id, s.last_trade_id, s.is_buyer_maker, s.is_best_match)
               IS DISTINCT FROM
               (r.ts, r.price, r.quantity, r.first_trade_id, r.last_trade_id, r.is_buyer_maker, r.is_best_match)
               THEN 'different'
       END AS problem, s.ts AS source_time, r.ts AS replica_time
FROM current_trades s FULL JOIN current_replica_trades r USING (symbol, agg_trade_id)
JOIN (SELECT symbol, min(ts) AS first_time, max(ts) AS last_time FROM current_replica_trades GROUP BY symbol)
    USING (symbol)
WHERE problem IS NOT NULL
