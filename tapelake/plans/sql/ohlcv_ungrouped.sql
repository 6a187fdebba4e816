WITH traded AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS bucket,
           first(price ORDER BY ts, agg_trade_id, write_seq) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY ts, agg_trade_id, write_seq) AS close, sum(quantity) AS volume
    FROM clean_trades GROUP BY bucket
)
SELECT bucket AS ts, open, high, low, close, coalesce(volume, 0) AS volume
FROM (SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 5 MINUTE)) AS bucket FROM traded)
LEFT JOIN traded USING (bucket)
