WITH known AS (
    SELECT symbol, agg_trade_id FROM new_trades
    UNION ALL
    SELECT symbol, max(agg_trade_id) FROM trades GROUP BY symbol
)
SELECT symbol, below + 1 AS gap_start, agg_trade_id - 1 AS gap_end, gap_end - gap_start + 1 AS missing_ids
FROM (SELECT *, lag(agg_trade_id) OVER (PARTITION BY symbol ORDER BY agg_trade_id) AS below FROM known)
WHERE below + 1 < agg_trade_id
