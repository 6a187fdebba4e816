SELECT * FROM unsynced_trades
