SELECT data_type, symbol, row_number() OVER (PARTITION BY data_type ORDER BY symbol) AS position,
       max(ts) AS latest_time, max(agg_trade_id) AS max_trade_id
FROM standing_rows GROUP BY data_type, symbol
