-- Quantities summed per snapshot, tick, side and floored price.
SELECT s.symbol, s.ts, tick_size, side,
       price::DECIMAL(20, 8) - price::DECIMAL(20, 8) % exact_tick AS bucket, sum(qty::DECIMAL(20, 8)) AS total
FROM snapshot_ticks s JOIN raw_levels USING (snapshot_id)
GROUP BY ALL
