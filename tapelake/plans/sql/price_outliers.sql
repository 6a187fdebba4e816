SELECT symbol, agg_trade_id, ts, price, median(price) OVER (PARTITION BY symbol, ts::DATE) AS median_price
FROM clean_trades
QUALIFY price > 2 * median_price OR price < median_price / 2
