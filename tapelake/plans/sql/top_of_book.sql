SELECT symbol, ts, best_bid, best_ask, (best_bid + best_ask) / 2 AS mid, best_ask - best_bid AS spread,
       spread / mid * 100 AS spread_pct
FROM usable_snapshots
