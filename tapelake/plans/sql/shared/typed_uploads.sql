-- The uploads with every unreadable field as null.
WITH trimmed AS (SELECT upload_seq, note, trim(COLUMNS(* EXCLUDE (upload_seq, note)), ' ') FROM trade_uploads)
SELECT upload_seq,
       try_cast(regexp_extract(agg_trade_id, '^[+-]?[0-9]+$') AS BIGINT) AS agg_trade_id,
       try_cast(regexp_extract(ts, '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?$')
                AS TIMESTAMP) AS ts,
       nullif(symbol, '') AS symbol,
       CASE WHEN regexp_full_match(COLUMNS('^(price|quantity)$'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(COLUMNS('^(price|quantity)$') AS DOUBLE))
            THEN try_cast(COLUMNS('^(price|quantity)$') AS DOUBLE) END,
       try_cast(regexp_extract(COLUMNS('^(first|last)_trade_id$'), '^[+-]?[0-9]+$') AS BIGINT),
       try_cast(regexp_extract(lower(COLUMNS('^is_')), '^(true|false|1|0)$') AS BOOLEAN),
       note
FROM trimmed
