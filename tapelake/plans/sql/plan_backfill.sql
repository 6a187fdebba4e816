WITH RECURSIVE known AS (
    SELECT * FROM (
        SELECT symbol, agg_trade_id, ts, 1 AS priority FROM fetched_trades
        UNION ALL SELECT symbol, agg_trade_id, ts, 2 FROM current_trades
    )
    WHERE agg_trade_id > 0 AND symbol <> ''
    QUALIFY row_number() OVER (PARTITION BY symbol, agg_trade_id ORDER BY priority) = 1
), wanted AS MATERIALIZED (
    SELECT symbol, lag(agg_trade_id) OVER (PARTITION BY symbol ORDER BY agg_trade_id) + 1 AS lo, agg_trade_id - 1 AS hi
    FROM known
    QUALIFY lo <= hi AND (ts IS NULL OR ts >= TIMESTAMP '2025-03-04 00:00:01' - INTERVAL 7 DAY)
), requests AS (
    SELECT symbol, 1::BIGINT AS position, min(lo) AS from_id FROM wanted GROUP BY symbol
    UNION ALL
    SELECT symbol, position + 1, min(greatest(lo, from_id + 1000))
    FROM requests JOIN wanted USING (symbol) WHERE hi - from_id >= 1000
    GROUP BY symbol, position
)
SELECT symbol, position, from_id, max(least(hi, from_id + 999)) AS last_id,
       sum(least(hi, from_id + 999) - greatest(lo, from_id) + 1)::BIGINT AS wanted_ids
FROM requests JOIN wanted USING (symbol) WHERE hi >= from_id AND lo - from_id < 1000
GROUP BY ALL
