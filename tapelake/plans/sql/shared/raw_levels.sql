-- Every listed level of every sound snapshot, as text.
SELECT snapshot_id, symbol, ts, side, position, pair ->> 0 AS price, pair ->> 1 AS qty
FROM (
    SELECT snapshot_id, symbol, ts, 'bid' AS side, generate_subscripts(bids, 1) AS position, unnest(bids) AS pair
    FROM judged_snapshots WHERE sound
    UNION ALL
    SELECT snapshot_id, symbol, ts, 'ask', generate_subscripts(asks, 1), unnest(asks)
    FROM judged_snapshots WHERE sound
)
