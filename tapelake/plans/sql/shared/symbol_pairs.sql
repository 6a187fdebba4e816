-- Correlations of four-hour returns over at least ten shared buckets.
WITH closes AS (
    SELECT symbol, time_bucket(INTERVAL 4 HOUR, ts) AS bucket, last(price ORDER BY ts, agg_trade_id) AS close
    FROM clean_trades GROUP BY ALL
), moves AS (
    SELECT c.symbol, c.bucket, ln(c.close / p.close) AS move
    FROM closes c JOIN closes p ON p.symbol = c.symbol AND p.bucket = c.bucket - INTERVAL 4 HOUR
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_returns,
       CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move) THEN corr(a.move, b.move) END AS correlation
FROM moves a JOIN moves b ON a.bucket = b.bucket AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 10
