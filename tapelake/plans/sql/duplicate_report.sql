WITH keys AS (
    SELECT 'trades' AS data_type, symbol, count(*) AS writes, count(DISTINCT t) AS versions
    FROM (SELECT * EXCLUDE (write_seq) FROM trades) t GROUP BY symbol, agg_trade_id
    UNION ALL
    SELECT 'orderbook', symbol, count(*), count(DISTINCT b)
    FROM (SELECT * EXCLUDE (write_seq) FROM order_books) b GROUP BY symbol, ts, tick_size
)
SELECT data_type, symbol, sum(writes)::BIGINT AS total_rows, count(*) AS distinct_keys,
       total_rows - distinct_keys AS dropped_rows,
       count(*) FILTER (writes > 1) AS repeated_keys, count(*) FILTER (versions > 1) AS conflicting_keys
FROM keys GROUP BY data_type, symbol
