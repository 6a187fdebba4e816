SELECT row_number() OVER (PARTITION BY symbol ORDER BY age DESC) AS position, * EXCLUDE (write_seq, age)
FROM aged_trades WHERE age BETWEEN 101 AND 200
