WITH kept AS (
    SELECT request_id, t.* EXCLUDE (write_seq, age)
    FROM read_requests r JOIN aged_trades t
      ON t.symbol = r.symbol AND ts BETWEEN coalesce(start_time, '-infinity') AND coalesce(end_time, 'infinity')
    WHERE endpoint = 'trades' AND coalesce(row_limit, 1000) BETWEEN 1 AND 100000 AND coalesce(row_offset, 0) >= 0
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY if(coalesce(from_tail, true), age, -age))
        - coalesce(row_offset, 0) BETWEEN 1 AND coalesce(row_limit, 1000)
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY ts, agg_trade_id) AS position,
       * EXCLUDE (request_id) REPLACE (
           if(NOT isnan(price), price, 0) AS price, if(NOT isnan(quantity), quantity, 0) AS quantity)
FROM kept
