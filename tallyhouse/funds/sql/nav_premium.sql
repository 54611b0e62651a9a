SELECT symbol, quote_date, row_number() OVER (PARTITION BY symbol ORDER BY quote_date DESC) AS recency, close_price,
       final_price,
       if(nav > 0 AND final_price > 0, nav - final_price, NULL) AS nav_gap,
       round_even(nav_gap * 10000 / nullif(final_price, 0), 0) / 100 AS nav_pct,
       if(nav_statistical > 0 AND final_price > 0, nav_statistical - final_price, NULL) AS statistical_gap,
       round_even(statistical_gap * 10000 / nullif(final_price, 0), 0) / 100 AS statistical_pct
FROM (SELECT DISTINCT * FROM fund_quotes)
