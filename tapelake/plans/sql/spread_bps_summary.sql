SELECT symbol, tick_size, count(*) AS book_count,
       avg(bps) AS mean_bps, stddev_samp(bps) AS std_bps, min(bps) AS min_bps,
       quantile_cont(bps, 0.25) AS p25_bps, quantile_cont(bps, 0.5) AS p50_bps, quantile_cont(bps, 0.75) AS p75_bps,
       max(bps) AS max_bps
FROM (
    SELECT *, 10000 * spread / ((best_bid + best_ask) / 2) AS bps
    FROM current_books WHERE best_bid > 0 AND best_ask > 0
)
GROUP BY ALL
