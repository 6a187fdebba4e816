SELECT write_seq, symbol, agg_trade_id, concat_ws(',',
    if(agg_trade_id <= 0, 'id', NULL), if(ts IS NULL, 'time', NULL), if(symbol = '', 'symbol', NULL),
    if(isfinite(price) AND price > 0, NULL, 'price'), if(isfinite(quantity) AND quantity > 0, NULL, 'quantity')
) AS violations
FROM trades WHERE violations <> ''
