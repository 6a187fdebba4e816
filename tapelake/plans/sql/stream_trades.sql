SELECT *, ts::DATE AS trade_date FROM fetched_trades
