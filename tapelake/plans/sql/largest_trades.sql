SELECT symbol, ts::DATE AS trade_date,
       row_number() OVER (PARTITION BY symbol, ts::DATE ORDER BY price * quantity DESC, agg_trade_id) AS position,
       agg_trade_id, ts, if(is_buyer_maker, 'sell', 'buy') AS side, price * quantity AS notional
FROM clean_trades
QUALIFY position <= 10
