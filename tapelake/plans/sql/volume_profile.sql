SELECT symbol, coalesce(tick, 1)::DOUBLE AS tick_size,
       (price::DECIMAL(30, 8) - price::DECIMAL(30, 8) % coalesce(tick, 1))::DOUBLE AS bucket_price,
       count(*) AS trade_count, sum(quantity) AS volume, sum(if(is_buyer_maker, 0, quantity)) AS buy_volume
FROM clean_trades LEFT JOIN configured_ticks USING (symbol)
GROUP BY ALL
