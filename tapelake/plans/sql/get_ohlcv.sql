WITH traded AS (
    SELECT request_id, r.symbol, width, coalesce(row_limit, 100) AS wanted, time_bucket(width, ts) AS bucket,
           first(price ORDER BY t.ts, agg_trade_id) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY t.ts, agg_trade_id) AS close, sum(quantity) AS volume
    FROM read_requests r
    JOIN standard_timeframes f ON f.timeframe = coalesce(r.timeframe, '1h')
    JOIN clean_trades t
      ON t.symbol = r.symbol AND ts BETWEEN coalesce(start_time, '-infinity') AND coalesce(end_time, 'infinity')
    WHERE endpoint = 'ohlcv' AND wanted BETWEEN 1 AND 10000
    GROUP BY ALL
), grid AS (
    SELECT request_id, symbol, unnest(generate_series(max(bucket), min(bucket), -width)[:wanted]) AS bucket
    FROM traded GROUP BY request_id, symbol, width, wanted
)
SELECT request_id, symbol, bucket AS ts, open, high, low, close, coalesce(volume, 0) AS volume
FROM grid LEFT JOIN traded USING (request_id, symbol, bucket)
