-- Every page once, with its records and whether it is sound.
WITH parsed AS (
    SELECT *, try_cast(payload AS JSON) AS body FROM (SELECT DISTINCT * FROM trade_pages)
)
SELECT page_id, symbol, fetched_at, from_id, http_status,
       json_extract(body, '$[*]') AS records,
       coalesce(http_status = 200 AND json_type(body) = 'ARRAY' AND len(records) = len(list_filter(records, lambda r:
           json_type(r, '$.a') LIKE '%BIGINT' AND json_type(r, '$.T') LIKE '%BIGINT'
           AND json_type(r, '$.f') LIKE '%BIGINT' AND json_type(r, '$.l') LIKE '%BIGINT'
           AND json_type(r, '$.m') = 'BOOLEAN' AND json_type(r, '$.M') = 'BOOLEAN'
           AND regexp_full_match(json_extract(r, '$.p'), '"[0-9]{1,12}(\.[0-9]{1,8})?"')
           AND regexp_full_match(json_extract(r, '$.q'), '"[0-9]{1,12}(\.[0-9]{1,8})?"'))), false) AS sound
FROM parsed
