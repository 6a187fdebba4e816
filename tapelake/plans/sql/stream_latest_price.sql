SELECT symbol, agg_trade_id, ts, price, quantity FROM page_records WHERE price > 0 AND quantity > 0
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, agg_trade_id DESC, page_id DESC, position DESC) = 1
