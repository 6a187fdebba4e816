-- Every hour from a symbol's first clean trade to its last.
SELECT symbol, ts, open, high, low, close, coalesce(volume, 0) AS volume
FROM (SELECT symbol, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM traded_hours GROUP BY symbol)
LEFT JOIN traded_hours USING (symbol, ts)
