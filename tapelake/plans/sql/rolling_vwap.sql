SELECT symbol, agg_trade_id, ts, count(*) OVER last_hour AS window_trades,
       sum(price * quantity) OVER last_hour / sum(quantity) OVER last_hour AS vwap_1h
FROM clean_trades
WINDOW last_hour AS (PARTITION BY symbol ORDER BY epoch_us(ts) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
