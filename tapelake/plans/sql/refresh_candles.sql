WITH merged AS (
    SELECT * FROM fetched_trades
    UNION ALL
    SELECT * EXCLUDE (write_seq) FROM current_trades ANTI JOIN fetched_trades USING (symbol, agg_trade_id)
), affected AS (
    SELECT symbol, date_trunc('hour', ts) AS bucket FROM fetched_trades
    UNION
    SELECT symbol, date_trunc('hour', ts) FROM current_trades SEMI JOIN fetched_trades USING (symbol, agg_trade_id)
    WHERE ts IS NOT NULL
), traded AS (
    SELECT symbol, date_trunc('hour', ts) AS bucket,
           first(price ORDER BY t.ts, agg_trade_id) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY t.ts, agg_trade_id) AS close, sum(quantity) AS volume
    FROM merged t
    WHERE symbol <> '' AND agg_trade_id > 0 AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0
    GROUP BY ALL
)
SELECT symbol, bucket AS ts, open, high, low, close, coalesce(volume, 0) AS volume
FROM affected LEFT JOIN traded USING (symbol, bucket)
