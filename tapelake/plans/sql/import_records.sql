WITH bodies AS (
    SELECT DISTINCT response_id, endpoint, try_cast(body AS JSON) AS envelope FROM api_responses WHERE http_status = 200
), elements AS (
    SELECT response_id, if(endpoint = 'hot', envelope ->> 'data_type', endpoint) AS kind,
           envelope ->> 'symbol' AS symbol,
           generate_subscripts(json_extract(envelope, '$.data[*]'), 1) AS position,
           unnest(json_extract(envelope, '$.data[*]')) AS r
    FROM bodies
    WHERE json_type(envelope, '$.symbol') = 'VARCHAR' AND json_type(envelope, '$.data') = 'ARRAY'
      AND list_has_all(['OBJECT'], json_type(envelope, '$.data[*]'))
)
SELECT response_id, position, kind, symbol, try_cast((r ->> 'timestamp')[:26] AS TIMESTAMP) AS ts,
       unnest(json_transform(r, '{
           "agg_trade_id": "BIGINT", "price": "DOUBLE", "quantity": "DOUBLE", "is_buyer_maker": "BOOLEAN",
           "tick_size": "DOUBLE", "best_bid": "DOUBLE", "best_ask": "DOUBLE",
           "bid_cum_usd_5": "DOUBLE", "ask_cum_usd_5": "DOUBLE",
           "open": "DOUBLE", "high": "DOUBLE", "low": "DOUBLE", "close": "DOUBLE", "volume": "DOUBLE"}'))
FROM elements
