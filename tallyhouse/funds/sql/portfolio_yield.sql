-- uses: fund_positions fund_deposits rate_entries
WITH sheet AS (
    SELECT fund, title, max(rate) AS rate
    FROM (FROM rate_entries QUALIFY rate_date = max(rate_date) OVER (PARTITION BY fund)) GROUP BY ALL
), assets AS (
    SELECT fund, market_value AS value, coalesce(rate, 0) AS rate
    FROM fund_positions LEFT JOIN sheet USING (fund, title) WHERE is_newest
    UNION ALL SELECT fund, coalesce(balance, 0), effective FROM fund_deposits
    UNION ALL SELECT symbol, 0, 0 FROM companies WHERE kind = 'fund'
)
SELECT fund, sum(value)::BIGINT AS total_value,
       (sum((rate * 1000000000000)::HUGEINT * value) // nullif(sum(value) * 10000000000, 0)) / 100 AS yield_pct
FROM assets GROUP BY fund
