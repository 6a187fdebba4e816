WITH sites AS (
    SELECT true AS is_source, * FROM standing_rows
    UNION ALL BY NAME
    SELECT false AS is_source, 'trades' AS data_type, symbol, ts, agg_trade_id FROM current_replica_trades
    UNION ALL BY NAME
    SELECT false AS is_source, 'orderbook' AS data_type, symbol, ts, tick_size FROM current_replica_books
), hot AS (
    SELECT * FROM sites WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY is_source, data_type, symbol ORDER BY ts DESC, agg_trade_id DESC, tick_size DESC) <= 1024
)
SELECT data_type, symbol, count(*) FILTER (NOT is_source) AS rows_before, count(*) FILTER (is_source) AS synced_rows,
       coalesce(min(ts) FILTER (is_source), min(ts)) AS first_time,
       coalesce(max(ts) FILTER (is_source), max(ts)) AS last_time
FROM hot GROUP BY ALL
