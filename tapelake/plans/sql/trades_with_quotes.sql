SELECT t.symbol, agg_trade_id, t.ts, price, q.ts AS quote_time, best_bid, best_ask, imbalance
FROM clean_trades t LEFT JOIN quotes q ON q.symbol = t.symbol AND q.ts BETWEEN t.ts - INTERVAL 60 SECOND AND t.ts
QUALIFY row_number() OVER (PARTITION BY t.symbol, agg_trade_id ORDER BY q.ts DESC) = 1
