SELECT *, notional / volume AS vwap, sum(notional) OVER to_date / sum(volume) OVER to_date AS vwap_to_date
FROM (
    SELECT symbol, ts::DATE AS trade_date, count(*) AS trade_count, sum(quantity) AS volume,
           sum(price * quantity) AS notional
    FROM clean_trades GROUP BY ALL
)
WINDOW to_date AS (PARTITION BY symbol ORDER BY trade_date)
