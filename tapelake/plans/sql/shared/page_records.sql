-- Every record of every sound page.
SELECT page_id, position, fetched_at,
       (r ->> '$.a')::BIGINT AS agg_trade_id, epoch_ms((r ->> '$.T')::BIGINT) AS ts, symbol,
       (r ->> '$.p')::DOUBLE AS price, (r ->> '$.q')::DOUBLE AS quantity,
       (r ->> '$.f')::BIGINT AS first_trade_id, (r ->> '$.l')::BIGINT AS last_trade_id,
       (r ->> '$.m')::BOOLEAN AS is_buyer_maker, (r ->> '$.M')::BOOLEAN AS is_best_match
FROM (
    SELECT page_id, symbol, fetched_at, unnest(records) AS r, generate_subscripts(records, 1) AS position
    FROM judged_pages WHERE sound
)
