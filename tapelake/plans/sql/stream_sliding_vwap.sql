SELECT symbol, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(back) AS window_start, count(*) AS trade_count,
       sum(quantity) AS volume, sum(price * quantity) / sum(quantity) AS vwap
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM first_records WHERE price > 0 AND quantity > 0)
GROUP BY ALL
