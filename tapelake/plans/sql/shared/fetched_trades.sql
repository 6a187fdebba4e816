-- Every fetched trade in the version that landed last.
SELECT agg_trade_id, ts, symbol, price, quantity, first_trade_id, last_trade_id, is_buyer_maker, is_best_match
FROM page_records
QUALIFY row_number() OVER (PARTITION BY symbol, agg_trade_id ORDER BY page_id DESC, position DESC) = 1
