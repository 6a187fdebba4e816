WITH versions AS (
    SELECT * FROM typed_uploads WHERE COLUMNS(* EXCLUDE (note)) IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM current_trades
)
SELECT agg_trade_id, ts, symbol, price, quantity, first_trade_id, last_trade_id, is_buyer_maker, is_best_match,
       CASE WHEN upload_seq IS NULL THEN 'kept'
            WHEN count(write_seq) OVER trade > 0 THEN 'replaced'
            ELSE 'inserted' END AS origin
FROM versions
WINDOW trade AS (PARTITION BY symbol, agg_trade_id)
QUALIFY row_number() OVER (trade ORDER BY upload_seq DESC NULLS LAST) = 1
