-- uses: trade_legs session_totals
SELECT *, value / volume AS price
FROM session_totals
JOIN (
    SELECT symbol, trade_date,
           count(DISTINCT holder) FILTER (side = 'buy') AS buyers,
           count(DISTINCT holder) FILTER (side = 'sell') AS sellers,
           count(DISTINCT holder) FILTER (side = 'buy' AND trade_date = since) AS newcomers
    FROM (SELECT *, min(trade_date) OVER (PARTITION BY symbol, holder) AS since FROM trade_legs) GROUP BY 1, 2
) USING (symbol, trade_date)
