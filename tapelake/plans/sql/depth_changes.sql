WITH compared AS (
    SELECT symbol, tick_size, ts, lag(ts) OVER (PARTITION BY symbol, tick_size ORDER BY ts) AS previous_time
    FROM current_books
    QUALIFY ts <= previous_time + INTERVAL 60 SECOND
), changes AS (
    SELECT c.*, side, price, coalesce(sum(if(l.ts = c.ts, qty, -qty)), 0) AS change
    FROM compared c
    LEFT JOIN stored_levels l
      ON l.symbol = c.symbol AND l.tick_size = c.tick_size AND l.ts BETWEEN previous_time AND c.ts
    GROUP BY ALL
)
SELECT symbol, tick_size, ts, previous_time,
       sum(if(side = 'bid', greatest(change, 0), 0)) AS bid_added,
       sum(if(side = 'bid', greatest(-change, 0), 0)) AS bid_removed,
       sum(if(side = 'ask', greatest(change, 0), 0)) AS ask_added,
       sum(if(side = 'ask', greatest(-change, 0), 0)) AS ask_removed
FROM changes GROUP BY ALL
