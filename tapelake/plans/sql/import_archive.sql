SELECT agg_trade_id, make_timestamp((ts_ns - (ts_ns % 1000 + 1000) % 1000) // 1000) AS ts, symbol, price, quantity,
       first_trade_id, last_trade_id, is_buyer_maker, is_best_match, ts::DATE AS trade_date, file_name
FROM archive_trades
WHERE regexp_full_match(file_name, regexp_escape(symbol) || '(_[0-9]{8})?\.parquet')
QUALIFY row_number() OVER (PARTITION BY symbol, agg_trade_id ORDER BY row_seq DESC) = 1
