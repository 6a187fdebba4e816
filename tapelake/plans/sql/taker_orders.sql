WITH marked AS (
    SELECT *, (lag(agg_trade_id) OVER by_id = agg_trade_id - 1 AND lag(ts) OVER by_id = ts
               AND lag(is_buyer_maker) OVER by_id = is_buyer_maker) IS NOT TRUE AS starts_order
    FROM clean_trades
    WINDOW by_id AS (PARTITION BY symbol ORDER BY agg_trade_id)
), counted AS (
    SELECT *, sum(starts_order::INT) OVER (PARTITION BY symbol ORDER BY agg_trade_id) AS order_number FROM marked
)
SELECT symbol, min(agg_trade_id) AS first_id, max(agg_trade_id) AS last_id, ts,
       if(is_buyer_maker, 'sell', 'buy') AS side, sum(quantity) AS volume, sum(price * quantity) AS notional,
       notional / volume AS avg_price, arg_min(price, agg_trade_id) AS first_price,
       if(is_buyer_maker, min(price), max(price)) AS worst_price
FROM counted
GROUP BY symbol, order_number, ts, is_buyer_maker
