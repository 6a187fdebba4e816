SELECT symbol, count(n.snapshot_id) AS new_rows, count(DISTINCT n.tick_size) AS tick_count, min(n.ts) AS first_time,
       count(n.snapshot_id + b.write_seq) AS replaced_rows, count(*) AS stored_rows
FROM snapshot_ticks n FULL JOIN current_books b USING (symbol, ts, tick_size)
GROUP BY symbol HAVING new_rows > 0
