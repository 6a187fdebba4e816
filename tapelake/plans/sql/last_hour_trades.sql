SELECT symbol, agg_trade_id, ts, price, quantity,
       if(is_buyer_maker, 'sell', 'buy') AS side, price * quantity AS notional
FROM clean_trades WHERE ts > TIMESTAMP '2025-03-01 12:00:00' - INTERVAL 1 HOUR
