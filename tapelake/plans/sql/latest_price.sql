SELECT symbol, agg_trade_id, ts, price, quantity FROM clean_trades
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, agg_trade_id DESC) = 1
