SELECT symbol, tick_size, hour_start, side, price, count(*) AS level_count, max(qty) AS max_qty,
       sum(qty) / any_value(books) AS avg_qty
FROM (SELECT *, date_trunc('hour', ts) AS hour_start FROM stored_levels WHERE qty IS NOT NULL)
JOIN (SELECT symbol, tick_size, date_trunc('hour', ts) AS hour_start, count(*) AS books FROM current_books GROUP BY ALL)
    USING (symbol, tick_size, hour_start)
GROUP BY ALL
