-- Prices and quantities count in units of 1e-8, and values in units of 1e-16, so the budget of 1000 is 1e19.
WITH levels AS (
    SELECT s.symbol, s.ts, if(side = 'ask', 'buy', 'sell') AS side, (price::DECIMAL(28, 8) * 100000000)::HUGEINT AS p,
           sum((qty::DECIMAL(28, 8) * 100000000)::HUGEINT) AS q
    FROM usable_snapshots s JOIN raw_levels USING (snapshot_id) GROUP BY ALL
), valued AS (
    SELECT *, 10000000000000000000::HUGEINT AS budget, if(p::DOUBLE * q::DOUBLE > 1e30, budget, p * q) AS worth
    FROM levels
), walked AS (
    SELECT *, greatest(0, least(worth,
        budget + worth - sum(worth) OVER (PARTITION BY symbol, ts, side ORDER BY if(side = 'buy', p, -p)))) AS spent
    FROM valued
)
SELECT symbol, ts, side, count(*) FILTER (spent > 0) AS levels_used,
       coalesce(sum(spent / p / 1e8) FILTER (spent > 0), 0) AS filled_qty,
       sum(spent) / 1e16 / nullif(filled_qty, 0) AS avg_price, sum(spent) = max(budget) AS is_complete
FROM walked GROUP BY symbol, ts, side
