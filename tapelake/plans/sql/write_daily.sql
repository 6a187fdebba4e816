SELECT symbol, trade_date, count(s.ts) AS rows_before, count(f.ts) AS batch_rows,
       count(s.ts - f.ts) AS replaced_rows, count(*) AS rows_after
FROM (SELECT *, ts::DATE AS trade_date FROM current_trades WHERE ts IS NOT NULL) s
FULL JOIN (SELECT *, ts::DATE AS trade_date FROM fetched_trades) f USING (symbol, trade_date, agg_trade_id)
GROUP BY symbol, trade_date HAVING batch_rows > 0
