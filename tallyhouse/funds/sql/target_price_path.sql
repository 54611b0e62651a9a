-- uses: jalali_days
WITH prices AS (
    SELECT DISTINCT symbol, quote_date, final_price FROM fund_quotes WHERE final_price > 0
    AND quote_date >= DATE '2023-10-23'
), days AS (
    SELECT symbol, day, is_workday, first_price, last_quoted
    FROM (
        SELECT symbol, min(quote_date) AS first_day, max(quote_date) AS last_quoted,
               arg_min(final_price, quote_date) AS first_price
        FROM prices GROUP BY symbol
    ) JOIN jalali_days ON day BETWEEN first_day AND first_day + 364
), gifts AS (
    SELECT w.symbol, w.day, if(w.day < c.day, 0.3, 0.4) AS gift
    FROM days c JOIN days w ON w.symbol = c.symbol AND w.is_workday AND NOT c.is_workday
    QUALIFY row_number() OVER (PARTITION BY c.symbol, c.day, w.day < c.day ORDER BY abs(w.day - c.day))
        <= if(w.day < c.day, 2, 1)
), accrued AS (
    SELECT *, sum(is_workday::INT + coalesce(gift, 0)) OVER (PARTITION BY symbol ORDER BY day) AS earned
    FROM days LEFT JOIN (SELECT symbol, day, sum(gift) AS gift FROM gifts GROUP BY ALL) USING (symbol, day)
)
SELECT a.symbol, day AS plan_date, is_workday,
       round_even(first_price * pow(1.25, earned / 365), 0)::BIGINT AS target_price,
       if(day <= last_quoted, final_price, NULL) AS actual_price, target_price - actual_price AS price_gap
FROM accrued a ASOF JOIN prices p ON p.symbol = a.symbol AND day >= quote_date
