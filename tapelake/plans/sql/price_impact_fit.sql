WITH hours AS (
    SELECT symbol, date_trunc('hour', ts), sum(if(is_buyer_maker, -1, 1)) / count(*) AS x,
           10000 * ln(last(price ORDER BY ts, agg_trade_id) / first(price ORDER BY ts, agg_trade_id)) AS y
    FROM clean_trades GROUP BY ALL HAVING count(*) >= 2
)
SELECT symbol, count(*) AS hour_count, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x) ^ 2, NULL) AS r_squared
FROM hours GROUP BY symbol HAVING hour_count >= 10
