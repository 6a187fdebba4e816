WITH sources AS (
    SELECT *, make_timestamp((ts_ns - (ts_ns % 1000 + 1000) % 1000) // 1000) AS ts,
           'archive' AS source_name, [1, row_seq] AS precedence
    FROM archive_trades WHERE suffix(file_name, '.parquet') AND NOT suffix(file_name, '_hot.parquet')
    UNION ALL BY NAME
    SELECT *, 'store' AS source_name, [2, write_seq] AS precedence FROM trades
    UNION ALL BY NAME
    SELECT *, 'pages' AS source_name, [3, page_id, position] AS precedence FROM page_records
)
SELECT agg_trade_id, ts, symbol, price, quantity, first_trade_id, last_trade_id, is_buyer_maker, is_best_match,
       source_name, file_name, page_id
FROM sources
QUALIFY row_number() OVER (PARTITION BY symbol, agg_trade_id ORDER BY precedence DESC) = 1
