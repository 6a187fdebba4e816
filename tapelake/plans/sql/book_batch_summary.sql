SELECT symbol, count(*) AS new_rows, count(DISTINCT tick_size) AS tick_count, min(ts) AS first_time
FROM snapshot_ticks GROUP BY symbol
