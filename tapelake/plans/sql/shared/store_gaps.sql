-- The runs of positive ids that are missing from the store.
SELECT symbol, lag(agg_trade_id) OVER by_id + 1 AS gap_start, agg_trade_id - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing_ids, lag(ts) OVER by_id AS before_time, ts AS after_time
FROM current_trades WHERE agg_trade_id > 0
WINDOW by_id AS (PARTITION BY symbol ORDER BY agg_trade_id)
QUALIFY missing_ids > 0
