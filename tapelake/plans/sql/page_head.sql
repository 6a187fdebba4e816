SELECT row_number() OVER (PARTITION BY symbol ORDER BY age DESC) - 100 AS position, * EXCLUDE (write_seq, age)
FROM aged_trades
QUALIFY position BETWEEN 1 AND 100
