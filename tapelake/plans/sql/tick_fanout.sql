SELECT symbol, ts, tick_size, snapshot_id FROM snapshot_ticks
