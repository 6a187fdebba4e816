-- The valid records that aren't from the future, with the minute up to which earlier pages had closed their symbol.
SELECT *, date_trunc('minute', greatest(
           max(ts) OVER (PARTITION BY symbol ORDER BY page_id RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) - INTERVAL 2 MINUTE,
           max(ts) OVER (ORDER BY page_id RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) - INTERVAL 6 HOUR,
           TIMESTAMP '0001-01-01')) AS closed_until
FROM page_records
WHERE symbol <> '' AND agg_trade_id > 0 AND price > 0 AND quantity > 0 AND ts <= fetched_at + INTERVAL 2 MINUTE
