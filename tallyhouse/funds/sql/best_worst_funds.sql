-- uses: fund_rank
WITH placed AS (
    SELECT horizon_days, symbol, compound_pct,
           row_number() OVER (PARTITION BY horizon_days ORDER BY compound_pct) AS place
    FROM fund_rank WHERE compound_pct > 0 AND compound_pct < 100
), ranked AS (
    SELECT *, avg(place) OVER (PARTITION BY horizon_days, compound_pct) AS return_rank FROM placed
)
SELECT horizon_days, 'top' AS list_name, symbol, compound_pct, return_rank
FROM ranked QUALIFY return_rank > max(return_rank) OVER (PARTITION BY horizon_days) - 5
UNION ALL
SELECT horizon_days, 'bottom', symbol, compound_pct, return_rank
FROM ranked QUALIFY return_rank < min(return_rank) OVER (PARTITION BY horizon_days) + 5
