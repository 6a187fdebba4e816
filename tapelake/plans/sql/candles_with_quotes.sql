WITH traded AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket, count(*) AS trade_count,
           last(price ORDER BY ts, agg_trade_id) AS close, sum(quantity) AS volume
    FROM clean_trades GROUP BY ALL
), quoted AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket, count(*) AS quote_count, arg_max(mid, ts) AS last_mid,
           avg(10000 * (best_ask - best_bid) / mid) AS avg_spread_bps, avg(imbalance) AS avg_imbalance
    FROM quotes GROUP BY ALL
)
SELECT symbol, bucket AS ts, coalesce(trade_count, 0) AS trade_count, close, coalesce(volume, 0) AS volume,
       coalesce(quote_count, 0) AS quote_count, last_mid, avg_spread_bps, avg_imbalance
FROM traded FULL JOIN quoted USING (symbol, bucket)
