WITH punctual AS (
    SELECT *, date_trunc('minute', ts) AS bucket,
           greatest(max(ts) OVER (PARTITION BY symbol) - INTERVAL 2 MINUTE, max(ts) OVER () - INTERVAL 6 HOUR) AS reached
    FROM timed_records WHERE ts >= closed_until
), closed AS (
    SELECT * FROM punctual r
    WHERE bucket + INTERVAL 1 MINUTE <= reached AND NOT EXISTS (
        SELECT 1 FROM punctual later
        WHERE later.symbol = r.symbol AND later.agg_trade_id = r.agg_trade_id AND later.closed_until <= r.ts
          AND (later.page_id, later.position) > (r.page_id, r.position))
)
SELECT symbol, bucket AS ts,
       first(price ORDER BY t.ts, agg_trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY t.ts, agg_trade_id) AS close, sum(quantity) AS volume
FROM closed t
GROUP BY 1, 2
