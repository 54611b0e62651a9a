-- uses: trader_results
SELECT symbol, holder, period_months, bought, sold, opening_shares, closing_shares,
       (profit // (scale * 1000000))::BIGINT AS profit_millions,
       if(profit = 0, 0, profit * 100 // nullif(outlay, 0))::BIGINT AS profit_pct
FROM trader_results WHERE period_months <= 12
QUALIFY sessions > lag(sessions, 1, 0) OVER (PARTITION BY symbol, holder ORDER BY period_months)
