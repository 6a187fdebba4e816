WITH hot AS (
    SELECT * FROM standing_rows WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY data_type, symbol ORDER BY ts DESC, agg_trade_id DESC, tick_size DESC) <= 5000
)
SELECT data_type, symbol,
       row_number() OVER (PARTITION BY data_type, symbol ORDER BY ts, agg_trade_id, tick_size) AS position,
       write_seq, ts
FROM hot
