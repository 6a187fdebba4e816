SELECT symbol, agg_trade_id, ts, price, quantity,
       count(*) OVER (newest_first ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING) AS recent_trades,
       sum(quantity) OVER (newest_first ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING) AS recent_volume
FROM clean_trades
WINDOW newest_first AS (PARTITION BY symbol ORDER BY ts DESC, agg_trade_id DESC)
QUALIFY row_number() OVER newest_first = 1
