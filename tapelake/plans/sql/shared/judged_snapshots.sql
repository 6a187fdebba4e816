-- Every snapshot once, with whether it is sound and, if so, its first prices.
WITH parsed AS (
    SELECT *, try_cast(payload AS JSON) AS body FROM (SELECT DISTINCT * FROM depth_snapshots)
), judged AS (
    SELECT snapshot_id, symbol, ts, http_status,
           json_extract(body, '$.bids[*]') AS bids, json_extract(body, '$.asks[*]') AS asks,
           coalesce(http_status = 200 AND json_type(body, '$.bids') = 'ARRAY' AND json_type(body, '$.asks') = 'ARRAY'
               AND len(bids || asks) = len(list_filter(bids || asks, lambda pair: regexp_full_match(
                   pair, '\["[0-9]{1,12}(\.[0-9]{1,8})?","[0-9]{1,12}(\.[0-9]{1,8})?"\]'))), false) AS sound
    FROM parsed
)
SELECT *, CASE WHEN sound THEN (bids[1] ->> 0)::DOUBLE END AS best_bid,
          CASE WHEN sound THEN (asks[1] ->> 0)::DOUBLE END AS best_ask
FROM judged
