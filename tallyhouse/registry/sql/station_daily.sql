-- uses: sided_legs
SELECT symbol, trade_date, coalesce(station, 'unknown') AS station,
       sum(bought)::BIGINT AS buy_volume, sum(sold)::BIGINT AS sell_volume,
       coalesce(sum(paid) // nullif(sum(bought), 0), 0)::BIGINT AS buy_price,
       coalesce(sum(received) // nullif(sum(sold), 0), 0)::BIGINT AS sell_price
FROM sided_legs GROUP BY 1, 2, 3
