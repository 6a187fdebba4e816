SELECT snapshot_id, s.symbol, s.ts, (best_bid + best_ask) / 2 AS mid, count(t.ts) AS trade_count,
       coalesce(sum(quantity) FILTER (NOT is_buyer_maker), 0) AS buy_volume,
       coalesce(sum(quantity) FILTER (is_buyer_maker), 0) AS sell_volume
FROM judged_snapshots s
LEFT JOIN first_records t ON t.symbol = s.symbol AND t.ts >= s.ts AND t.ts < s.ts + INTERVAL 30 SECOND
WHERE best_bid > 0 AND best_ask > 0
GROUP BY ALL
