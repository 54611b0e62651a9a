-- uses: trade_legs
SELECT symbol, trade_date, sum(volume) AS volume, sum(value) AS value,
       max(price) AS high, min(price) AS low, avg(price) AS plain_mean
FROM trade_legs WHERE side = 'buy' GROUP BY ALL
