-- The limits are in thousandths.
-- uses: fund_assets
WITH limits(limit_name, classes, per_item, low, high) AS (
    VALUES ('all_stocks', ['stock'], false, NULL, 100), ('one_stock', ['stock'], true, NULL, 30),
           ('all_bonds', ['government', 'corporate'], false, 400, NULL),
           ('government', ['government'], false, 250, 300),
           ('corporate', ['corporate'], false, NULL, NULL),
           ('all_deposits', ['bank'], false, NULL, 400), ('one_bank', ['bank'], true, NULL, 133)
), sums AS (
    SELECT fund, limit_name, if(per_item, item, '') AS name, low, high, total, sum(value) AS held
    FROM (SELECT *, sum(value) OVER (PARTITION BY fund) AS total FROM fund_assets)
    JOIN limits ON list_contains(classes, asset_class) AND (item IS NOT NULL OR NOT per_item)
    WHERE total > 0 GROUP BY ALL
)
SELECT fund, limit_name, name AS item, held::BIGINT AS held_value, (held * 10000 // total) / 100 AS weight_pct,
       coalesce(held * 1000 > high * total OR held * 1000 < low * total, false) AS breach,
       ((high * total - held * 1000) // (1000 - high))::BIGINT AS to_max,
       ((low * total - held * 1000) // (1000 - low))::BIGINT AS to_min
FROM sums
