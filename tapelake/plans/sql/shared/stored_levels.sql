-- One row per current book, side and level that has a price.
SELECT symbol, ts, tick_size, name[:3] AS side, regexp_extract(name, '[0-9]+$')::INTEGER AS level_no,
       max(value) FILTER (name[5:] ^@ 'price') AS price, max(value) FILTER (name[5:] ^@ 'qty') AS qty,
       max(value) FILTER (name[5:] ^@ 'cum_qty') AS cum_qty, max(value) FILTER (name[5:] ^@ 'cum_usd') AS cum_usd
FROM (UNPIVOT (SELECT * FROM current_books) ON COLUMNS('^(bid|ask)_'))
GROUP BY ALL
HAVING price IS NOT NULL
