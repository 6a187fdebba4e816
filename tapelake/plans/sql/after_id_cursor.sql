SELECT * FROM new_trades
