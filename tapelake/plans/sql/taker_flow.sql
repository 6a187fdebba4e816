SELECT symbol, date_trunc('hour', ts) AS hour_start,
       count(*) FILTER (NOT is_buyer_maker) AS buy_trades, count(*) FILTER (is_buyer_maker) AS sell_trades,
       sum(if(is_buyer_maker, 0, quantity)) AS buy_volume, sum(if(is_buyer_maker, quantity, 0)) AS sell_volume,
       sum(if(is_buyer_maker, 0, price * quantity)) AS buy_notional,
       sum(if(is_buyer_maker, price * quantity, 0)) AS sell_notional,
       buy_volume / sum(quantity) AS buy_share
FROM clean_trades GROUP BY 1, 2
