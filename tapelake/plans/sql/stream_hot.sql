WITH candidates AS (
    SELECT * FROM fetched_trades
    UNION ALL
    SELECT * EXCLUDE (write_seq, age) FROM aged_trades ANTI JOIN fetched_trades USING (symbol, agg_trade_id)
    WHERE age <= 5000
)
SELECT row_number() OVER (PARTITION BY symbol ORDER BY ts, agg_trade_id) AS position, *
FROM (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, agg_trade_id DESC) <= 5000
)
