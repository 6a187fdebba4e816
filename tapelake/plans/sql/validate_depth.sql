SELECT *, verdict IN ('bad_level', 'crossed', 'ok') AS usable
FROM (
    SELECT snapshot_id, symbol, ts, best_bid, best_ask, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
        WHEN NOT sound THEN 'malformed'
        WHEN len(bids) = 0 OR len(asks) = 0 THEN 'empty_side'
        WHEN best_bid = 0 OR best_ask = 0 THEN 'zero_best'
        WHEN snapshot_id IN (SELECT snapshot_id FROM raw_levels WHERE 0 IN (price::DOUBLE, qty::DOUBLE))
            THEN 'bad_level'
        WHEN best_ask < best_bid THEN 'crossed'
        ELSE 'ok' END AS verdict
    FROM judged_snapshots
)
