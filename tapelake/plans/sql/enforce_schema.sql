SELECT *, concat_ws(',',
    if(agg_trade_id IS NULL, 'agg_trade_id', NULL), if(ts IS NULL, 'ts', NULL), if(symbol IS NULL, 'symbol', NULL),
    if(price IS NULL, 'price', NULL), if(quantity IS NULL, 'quantity', NULL),
    if(first_trade_id IS NULL, 'first_trade_id', NULL), if(last_trade_id IS NULL, 'last_trade_id', NULL),
    if(is_buyer_maker IS NULL, 'is_buyer_maker', NULL), if(is_best_match IS NULL, 'is_best_match', NULL)
) AS failed_columns
FROM typed_uploads
