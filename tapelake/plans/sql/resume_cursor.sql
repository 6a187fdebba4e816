WITH RECURSIVE reaches AS (
    SELECT page_id, p.symbol, from_id, max(agg_trade_id) AS reach
    FROM judged_pages p JOIN page_records USING (page_id) GROUP BY ALL
), walk AS (
    SELECT symbol, start_id, start_id AS end_id, 0::BIGINT AS moves
    FROM (SELECT DISTINCT symbol FROM trade_pages)
    LEFT JOIN (SELECT symbol, max(agg_trade_id) AS start_id FROM trades GROUP BY symbol) USING (symbol)
    UNION ALL
    SELECT symbol, start_id, max(reach), moves + 1
    FROM walk JOIN reaches USING (symbol)
    WHERE if(end_id IS NULL, from_id IS NULL, from_id <= end_id::HUGEINT + 1 AND reach > end_id)
    GROUP BY symbol, start_id, moves
)
SELECT *, (SELECT count(*) FROM reaches r
           WHERE r.symbol = w.symbol AND coalesce(reach > w.end_id, true)) AS stranded_pages
FROM (SELECT * FROM walk QUALIFY moves = max(moves) OVER (PARTITION BY symbol)) w
