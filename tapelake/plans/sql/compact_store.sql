SELECT data_type, symbol,
       row_number() OVER (PARTITION BY data_type, symbol ORDER BY ts NULLS LAST, agg_trade_id, tick_size) AS position,
       write_seq, ts
FROM standing_rows
