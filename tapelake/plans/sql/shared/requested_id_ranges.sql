-- The ids that each backfill request's two times resolve to.
SELECT request_id, symbol,
       (SELECT min(agg_trade_id) FROM fetched_trades f WHERE f.symbol = r.symbol
           AND f.ts BETWEEN r.start_time - INTERVAL 60 SECOND AND r.start_time + INTERVAL 60 SECOND) AS start_id,
       (SELECT min(agg_trade_id) FROM fetched_trades f WHERE f.symbol = r.symbol
           AND f.ts BETWEEN r.end_time - INTERVAL 60 SECOND AND r.end_time + INTERVAL 60 SECOND) AS end_id
FROM backfill_requests r WHERE end_time IS NOT NULL
