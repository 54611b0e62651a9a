-- uses: asset_mix
WITH classes(asset_class, position, cap_pct) AS (
    VALUES ('stock', 1, 10), ('bank', 2, 40), ('government', 3, 35), ('corporate', 4, NULL)
), rooms AS (
    SELECT *, greatest(coalesce(total * cap_pct // 100 - held_value, 200000000000), 0) AS room
    FROM (SELECT *, sum(held_value) OVER (PARTITION BY fund) + 200000000000 AS total FROM asset_mix)
    JOIN classes USING (asset_class), unnest(['normal', 'conservative']) AS strategies(strategy)
)
SELECT fund, strategy, asset_class, held_value AS value_before,
       (least(sum(room) OVER so_far, 200000000000) - least(sum(room) OVER so_far - room, 200000000000))::BIGINT
           AS allotted,
       (held_value + allotted) / total AS weight_after
FROM rooms
WINDOW so_far AS (PARTITION BY fund, strategy ORDER BY strategy = 'conservative' AND asset_class = 'stock', position)
