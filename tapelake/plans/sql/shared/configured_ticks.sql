-- The distinct positive tick sizes of every symbol that has any.
SELECT DISTINCT symbol, try_cast(entry AS DECIMAL(30, 8)) AS tick
FROM (SELECT symbol, unnest(tick_sizes) AS entry FROM tick_config)
WHERE tick > 0
