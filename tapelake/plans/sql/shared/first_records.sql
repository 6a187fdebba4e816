-- Every fetched trade in the version that landed first.
SELECT * FROM page_records
QUALIFY row_number() OVER (PARTITION BY symbol, agg_trade_id ORDER BY page_id, position) = 1
