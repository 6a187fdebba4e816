WITH collected AS (
    SELECT 'trades' AS data_type, symbol, ts FROM fetched_trades
    UNION ALL
    SELECT 'trades', symbol, ts FROM current_trades ANTI JOIN fetched_trades USING (symbol, agg_trade_id)
    UNION ALL
    SELECT 'orderbook', symbol, ts FROM snapshot_ticks FULL JOIN current_books USING (symbol, ts, tick_size)
)
SELECT data_type, symbol, ts::DATE AS data_date, count(*) AS row_count, min(ts) AS first_time, max(ts) AS last_time
FROM collected WHERE ts::DATE >= TIMESTAMP '2025-03-04 00:00:01' - INTERVAL 30 DAY
GROUP BY ALL
