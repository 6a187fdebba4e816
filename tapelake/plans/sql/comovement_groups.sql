WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS near, unnest([symbol_b, symbol_a]) AS far
    FROM symbol_pairs WHERE correlation >= 0.6
), reachable AS (
    SELECT DISTINCT symbol, symbol AS member FROM clean_trades
    UNION
    SELECT symbol, far FROM reachable JOIN links ON near = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE near = symbol) AS link_count
FROM reachable GROUP BY symbol
