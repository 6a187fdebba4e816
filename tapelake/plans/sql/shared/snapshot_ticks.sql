-- Every usable snapshot at each of its symbol's ticks.
SELECT s.*, coalesce(tick, 1) AS exact_tick, exact_tick::DOUBLE AS tick_size
FROM usable_snapshots s LEFT JOIN configured_ticks USING (symbol)
