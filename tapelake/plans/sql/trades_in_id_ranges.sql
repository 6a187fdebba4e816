SELECT * FROM fetched_trades f
SEMI JOIN requested_id_ranges r ON r.symbol = f.symbol AND agg_trade_id >= start_id AND agg_trade_id < end_id
