WITH trade_counts AS (
    SELECT symbol AS owner, count(*) AS total,
           count(*) FILTER (NOT isnan(price)) AS price, count(*) FILTER (NOT isnan(quantity)) AS quantity,
           count(COLUMNS(* EXCLUDE (write_seq, price, quantity)))
    FROM current_trades GROUP BY owner
), book_counts AS (
    SELECT symbol AS owner, count(*) AS total, count(COLUMNS(* EXCLUDE (write_seq))) FROM current_books GROUP BY owner
), listed AS (
    SELECT 'trades' AS data_type, * FROM (UNPIVOT trade_counts ON COLUMNS(* EXCLUDE (owner, total)))
    UNION ALL
    SELECT 'orderbook', * FROM (UNPIVOT book_counts ON COLUMNS(* EXCLUDE (owner, total)))
)
SELECT data_type, owner AS symbol, name AS column_name, value AS filled_rows, total - value AS missing_rows
FROM listed
WHERE value > 0 OR NOT regexp_matches(name, '_[0-9]+$')
