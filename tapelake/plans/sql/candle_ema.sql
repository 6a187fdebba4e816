WITH RECURSIVE series AS (
    SELECT symbol, bucket AS ts, close, row_number() OVER (PARTITION BY symbol ORDER BY bucket) AS n
    FROM (
        SELECT symbol, date_trunc('minute', ts) AS bucket, last(price ORDER BY ts, agg_trade_id) AS close
        FROM clean_trades GROUP BY ALL
    )
), smoothed AS (
    SELECT *, close AS ema_12, close AS ema_26 FROM series WHERE n = 1
    UNION ALL
    SELECT s.*, 2 / 13 * s.close + 11 / 13 * ema_12, 2 / 27 * s.close + 25 / 27 * ema_26
    FROM smoothed p JOIN series s ON s.symbol = p.symbol AND s.n = p.n + 1
)
SELECT * EXCLUDE (n) FROM smoothed
