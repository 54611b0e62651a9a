-- uses: trade_legs register_rows
WITH last_dates AS (
    SELECT r.symbol, r.holder, shares, sides.side, max(trade_date) FILTER (sides.side IN (l.side, 'any')) AS last_date
    FROM register_rows r
    LEFT JOIN trade_legs l USING (symbol, holder), unnest(['buy', 'sell', 'any']) AS sides(side)
    WHERE report_date = as_of GROUP BY ALL
), aged AS (
    SELECT *, DATE '2024-04-06' - coalesce(last_date, min(last_date) OVER whole) AS age, sum(shares) OVER whole AS total
    FROM last_dates WINDOW whole AS (PARTITION BY symbol, side)
)
SELECT symbol, side, (floor(age / 100) * 100)::INT AS bucket_start, count(*) AS holders, sum(shares)::BIGINT AS shares,
       round_even(sum(shares) * 10000 / nullif(max(total), 0), 0) / 100 AS pct
FROM aged WHERE age IS NOT NULL GROUP BY 1, 2, 3
