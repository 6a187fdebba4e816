WITH days AS (
    SELECT symbol, unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY)) AS day
    FROM clean_trades GROUP BY symbol
), labelled AS (
    SELECT *, unnest(['W', 'MS', 'ME']) AS timeframe,
           unnest([date_trunc('week', day) + INTERVAL 6 DAY, date_trunc('month', day), last_day(day)]) AS label
    FROM days
)
SELECT timeframe, d.symbol, label::TIMESTAMP AS ts,
       first(price ORDER BY t.ts, agg_trade_id) FILTER (price IS NOT NULL) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY t.ts, agg_trade_id) FILTER (price IS NOT NULL) AS close, coalesce(sum(quantity), 0) AS volume
FROM labelled d LEFT JOIN clean_trades t ON t.symbol = d.symbol AND t.ts::DATE = day
GROUP BY 1, 2, 3
