SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS position, * EXCLUDE (symbol)
FROM (SELECT * FROM hourly_candles QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) <= 24)
