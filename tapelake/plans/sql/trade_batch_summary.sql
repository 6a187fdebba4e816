SELECT symbol, count(agg_trade_id) AS new_rows, min(ts) AS start_time, max(ts) AS end_time
FROM (SELECT DISTINCT symbol FROM trade_pages) LEFT JOIN new_trades USING (symbol)
GROUP BY symbol
