-- uses: trader_results trade_legs
SELECT symbol, holder, bought, sold, opening_shares, closing_shares,
       (profit // (scale * 1000000))::BIGINT AS profit_millions,
       (profit * 100 // nullif(outlay, 0))::BIGINT AS profit_pct,
       (paid * 3632 // 1000000000000)::BIGINT AS buy_fee_millions,
       (received * 88 // 10000000000)::BIGINT AS sell_fee_millions, stations
FROM trader_results
JOIN (SELECT symbol, holder, list_sort(list_distinct(list(station)))[:4] AS stations FROM trade_legs GROUP BY 1, 2)
    USING (symbol, holder)
WHERE period_months = 10000
