WITH ages AS (
    SELECT page_id, count(*) AS found, min(epoch_us(fetched_at) - epoch_us(ts)) / 1e6 AS youngest,
           max(epoch_us(fetched_at) - epoch_us(ts)) / 1e6 AS oldest
    FROM page_records GROUP BY page_id
)
SELECT symbol, date_trunc('hour', fetched_at) AS hour_start, count(*) AS page_count,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_pages,
       count(*) FILTER (http_status = 200 AND NOT sound) AS malformed_pages,
       count(*) FILTER (sound AND found IS NULL) AS empty_pages,
       coalesce(sum(found), 0)::BIGINT AS record_count, min(youngest) AS min_age_seconds, max(oldest) AS max_age_seconds
FROM judged_pages LEFT JOIN ages USING (page_id)
GROUP BY ALL
