SELECT * FROM hourly_candles
