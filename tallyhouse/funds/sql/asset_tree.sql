-- uses: fund_assets
WITH nodes AS (
    SELECT fund, CASE asset_class WHEN 'bank' THEN 'deposits' WHEN 'stock' THEN 'stocks' ELSE 'bonds' END AS family,
           asset_class, item, value, sum(value) OVER (PARTITION BY fund) AS total
    FROM fund_assets WHERE item IS NOT NULL
)
SELECT fund, family, asset_class, item,
       ['item', 'asset_class', 'family', 'fund'][bit_count(grouping(family, asset_class, item)) + 1] AS level,
       count(*) AS assets, sum(value)::BIGINT AS held_value, (sum(value) * 10000 // nullif(max(total), 0)) / 100 AS pct
FROM nodes GROUP BY fund, ROLLUP (family, asset_class, item)
