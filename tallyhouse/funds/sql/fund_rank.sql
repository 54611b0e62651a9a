-- uses: trailing_returns fund_universe
SELECT symbol, horizon_days, compound_pct, avg(place) OVER (PARTITION BY horizon_days, compound_pct) AS return_rank,
       count(*) FILTER (compound_pct > 0) OVER (PARTITION BY horizon_days) AS positive_funds
FROM (
    SELECT *, row_number() OVER (PARTITION BY horizon_days ORDER BY compound_pct DESC) AS place
    FROM trailing_returns JOIN fund_universe USING (symbol) WHERE fund_type = 'fixed_income'
)
