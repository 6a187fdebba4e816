WITH copied AS (
    SELECT * FROM current_books b
    WHERE coalesce(ts > (SELECT max(ts) FROM replica_books r WHERE r.symbol = b.symbol), true)
)
SELECT symbol, max(r.ts) AS cursor_time, count(c.ts) AS synced_rows, count(DISTINCT c.ts) AS synced_snapshots,
       count(*) AS target_rows, max(ts) AS latest_time
FROM current_replica_books r FULL JOIN copied c USING (symbol, ts, tick_size)
GROUP BY symbol
