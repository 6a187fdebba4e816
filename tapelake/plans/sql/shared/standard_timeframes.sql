-- The timeframes that reads can ask for.
SELECT timeframe, to_minutes(minutes) AS width
FROM (VALUES ('1min', 1), ('5min', 5), ('15min', 15), ('1h', 60), ('4h', 240), ('1D', 1440)) t(timeframe, minutes)
