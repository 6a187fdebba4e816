-- Current trades that are newer than all of their symbol's at the second site.
SELECT * EXCLUDE (write_seq) FROM current_trades t
WHERE (SELECT max(ts) IS NULL OR t.ts > max(ts) FROM current_replica_trades r WHERE r.symbol = t.symbol)
