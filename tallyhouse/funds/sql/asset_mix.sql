-- uses: fund_assets
SELECT *, round_even(held_value::HUGEINT * 1000 / nullif(sum(held_value) OVER (PARTITION BY fund), 0), 0) / 10 AS pct
FROM (SELECT fund, asset_class, sum(value)::BIGINT AS held_value FROM fund_assets GROUP BY ALL)
