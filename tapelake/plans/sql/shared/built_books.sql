-- The totals of every book row that is built from raw depth.
SELECT *, (bid_qty - ask_qty) / (bid_qty + ask_qty + 1e-9) AS imbalance, bid_qty / (ask_qty + 1e-9) AS depth_ratio
FROM (
    SELECT symbol, ts, tick_size, best_bid, best_ask,
           count_if(side = 'bid')::INTEGER AS bid_levels, count_if(side = 'ask')::INTEGER AS ask_levels,
           sum(price * qty) FILTER (side = 'bid') AS bid_usd, sum(price * qty) FILTER (side = 'ask') AS ask_usd,
           max(cum_qty) FILTER (side = 'bid') AS bid_qty, max(cum_qty) FILTER (side = 'ask') AS ask_qty
    FROM ladder_levels JOIN usable_snapshots USING (symbol, ts)
    GROUP BY ALL
)
