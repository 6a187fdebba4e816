SELECT row_number() OVER (PARTITION BY symbol ORDER BY age DESC) AS position,
       * EXCLUDE (write_seq, age) REPLACE (
           if(NOT isnan(price), price, 0) AS price, if(NOT isnan(quantity), quantity, 0) AS quantity)
FROM aged_trades WHERE age <= 1024 AND ts >= TIMESTAMP '2025-02-24'
