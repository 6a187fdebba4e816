SELECT request_id, r.symbol, start_id, end_id, if(start_id IS NULL OR end_id IS NULL, 'skipped', 'done') AS status,
       count(f.agg_trade_id) AS fetched_rows, count(f.agg_trade_id) - count(t.write_seq) AS added_rows,
       count(DISTINCT f.ts::DATE) AS day_count
FROM requested_id_ranges r
LEFT JOIN fetched_trades f ON f.symbol = r.symbol AND f.agg_trade_id >= start_id AND f.agg_trade_id < end_id
LEFT JOIN current_trades t ON t.symbol = f.symbol AND t.agg_trade_id = f.agg_trade_id
GROUP BY ALL
