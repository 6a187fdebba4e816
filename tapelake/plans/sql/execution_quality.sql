WITH around AS (
    SELECT *, if(is_buyer_maker, -1, 1) AS direction,
           (SELECT arg_max(mid, q.ts) FROM quotes q
            WHERE q.symbol = t.symbol AND q.ts BETWEEN t.ts - INTERVAL 60 SECOND AND t.ts) AS earlier,
           (SELECT arg_min(mid, q.ts) FROM quotes q
            WHERE q.symbol = t.symbol AND q.ts BETWEEN t.ts + INTERVAL 30 SECOND AND t.ts + INTERVAL 90 SECOND) AS later
    FROM clean_trades t
)
SELECT symbol, ts::DATE AS trade_date, count(*) AS quoted_trades,
       sum(quantity * 20000 * direction * (price - earlier) / earlier) / sum(quantity) AS effective_bps,
       count(later) AS followed_trades,
       sum(quantity * 10000 * direction * (later - earlier) / earlier)
           / sum(quantity) FILTER (later IS NOT NULL) AS impact_bps
FROM around WHERE earlier IS NOT NULL GROUP BY ALL
