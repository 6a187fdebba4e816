SELECT symbol, cursor_id, coalesce(added, 0) AS new_rows, start_time, end_time,
       coalesce(held, 0) + new_rows AS stored_rows, rejected_pages
FROM (SELECT symbol, count(*) FILTER (NOT sound) AS rejected_pages FROM judged_pages GROUP BY symbol)
LEFT JOIN (SELECT symbol, max(agg_trade_id) AS cursor_id, count(*) AS held FROM current_trades GROUP BY symbol)
    USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS added, min(ts) AS start_time, max(ts) AS end_time FROM new_trades GROUP BY symbol)
    USING (symbol)
