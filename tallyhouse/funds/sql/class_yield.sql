-- uses: fund_positions rate_entries
SELECT fund, asset_class, count(*) AS holdings, count(*) - count(rate) AS unrated,
       sum(market_value)::BIGINT AS held_value,
       round_even(sum(coalesce(rate, 0) * 100 * market_value::DECIMAL(20, 0)) / nullif(held_value, 0), 0) / 100
           AS yield_pct
FROM fund_positions
LEFT JOIN (SELECT fund, title, first(rate ORDER BY rate_date DESC, rate DESC) AS rate FROM rate_entries GROUP BY 1, 2)
    USING (fund, title)
WHERE is_newest GROUP BY 1, 2
