SELECT data_type, symbol, ts::DATE AS data_date, count(*) AS row_count,
       data_date < TIMESTAMP '2025-03-01 12:00:00' - INTERVAL 30 DAY AS expired, if(expired, 0, row_count) AS rows_left
FROM standing_rows WHERE ts IS NOT NULL GROUP BY 1, 2, 3
