WITH summarised AS (
    SELECT *, coalesce(*COLUMNS('^bid_price_')) AS any_bid, coalesce(*COLUMNS('^ask_price_')) AS any_ask,
           list_min([*COLUMNS('^(bid|ask)_qty_')]) AS least_qty
    FROM order_books
)
SELECT write_seq, symbol, ts, tick_size, concat_ws(',',
    if(list_contains(coalesce(allowed, [1.0]), tick_size), NULL, 'tick'),
    if(best_bid <= 0, 'best_bid', NULL), if(best_ask <= 0, 'best_ask', NULL),
    if(spread < 0 OR spread_pct < 0, 'spread', NULL),
    if(any_bid IS NULL OR any_ask IS NULL, 'levels', NULL), if(least_qty <= 0, 'level_qty', NULL)
) AS violations
FROM summarised
LEFT JOIN (SELECT symbol, list(tick::DOUBLE) AS allowed FROM configured_ticks GROUP BY symbol) USING (symbol)
WHERE violations <> ''
