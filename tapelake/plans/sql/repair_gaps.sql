WITH counted AS (
    SELECT g.symbol, gap_start, gap_end, count(agg_trade_id) AS filled_ids
    FROM store_gaps g LEFT JOIN fetched_trades f ON f.symbol = g.symbol AND agg_trade_id BETWEEN gap_start AND gap_end
    GROUP BY ALL
)
SELECT *, gap_end - gap_start + 1 - filled_ids AS missing_ids,
       CASE WHEN missing_ids = 0 THEN 'closed' WHEN filled_ids = 0 THEN 'open' ELSE 'partial' END AS status
FROM counted
