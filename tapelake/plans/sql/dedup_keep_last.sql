SELECT * FROM current_trades
