SELECT * EXCLUDE (write_seq) FROM current_trades WHERE ts BETWEEN TIMESTAMP '2025-02-10' AND TIMESTAMP '2025-02-17'
