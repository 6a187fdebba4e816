WITH closes AS (
    SELECT symbol, ts::DATE AS trade_date, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket,
           last(price ORDER BY ts, agg_trade_id) AS close
    FROM clean_trades GROUP BY ALL
)
SELECT symbol, trade_date, count(move) AS return_count, sqrt(sum(move * move)) AS volatility
FROM (SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY bucket)) AS move FROM closes)
GROUP BY ALL
