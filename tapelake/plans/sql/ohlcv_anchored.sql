WITH anchored AS (
    SELECT *, date_trunc('day', min(ts) OVER (PARTITION BY symbol))::TIMESTAMP AS origin,
           unnest(['7min', '2D']) AS timeframe, unnest([INTERVAL 7 MINUTE, INTERVAL 48 HOUR]) AS width
    FROM clean_trades
), traded AS (
    SELECT timeframe, symbol, width, time_bucket(width, ts, origin) AS bucket,
           first(price ORDER BY t.ts, agg_trade_id) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY t.ts, agg_trade_id) AS close, sum(quantity) AS volume
    FROM anchored t GROUP BY ALL
), grid AS (
    SELECT timeframe, symbol, unnest(generate_series(min(bucket), max(bucket), width)) AS bucket
    FROM traded GROUP BY timeframe, symbol, width
)
SELECT timeframe, symbol, bucket AS ts, open, high, low, close, coalesce(volume, 0) AS volume
FROM grid LEFT JOIN traded USING (timeframe, symbol, bucket)
