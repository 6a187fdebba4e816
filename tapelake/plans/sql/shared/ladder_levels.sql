-- The 15 best buckets of each side with their running totals.
SELECT symbol, ts, tick_size, side, (row_number() OVER best_first)::INTEGER AS level_no,
       bucket::DOUBLE AS price, total::DOUBLE AS qty, (sum(total) OVER best_first)::DOUBLE AS cum_qty,
       sum(bucket::DOUBLE * total::DOUBLE) OVER best_first AS cum_usd
FROM price_buckets
WINDOW best_first AS (PARTITION BY symbol, ts, tick_size, side ORDER BY if(side = 'bid', -bucket, bucket))
QUALIFY level_no <= 15
