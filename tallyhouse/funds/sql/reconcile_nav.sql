-- uses: fund_assets
WITH navs AS (
    SELECT symbol AS fund, quote_date AS nav_date, nav_statistical::HUGEINT * units AS published
    FROM fund_quotes WHERE nav_statistical > 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY quote_date DESC) = 1
)
SELECT fund, booked_value, nav_date, published::DECIMAL(38, 0) AS published_value,
       (booked_value - published)::DECIMAL(38, 0) AS difference
FROM (SELECT fund, sum(value)::BIGINT AS booked_value FROM fund_assets GROUP BY fund) LEFT JOIN navs USING (fund)
