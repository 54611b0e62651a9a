-- uses: nav_premium
WITH truncated AS (
    SELECT symbol, quote_date, final_price, nav_gap, (nav_gap * 10000 // nullif(final_price, 0)) / 100 AS nav_pct,
           statistical_gap, (statistical_gap * 10000 // nullif(final_price, 0)) / 100 AS statistical_pct
    FROM nav_premium
)
SELECT *, max(abs(nav_pct)) OVER fund AS widest_nav_pct, max(abs(statistical_pct)) OVER fund AS widest_statistical_pct
FROM truncated WINDOW fund AS (PARTITION BY symbol) QUALIFY quote_date = max(quote_date) OVER fund
