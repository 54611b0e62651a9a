-- uses: daily_bars feature_grid
WITH labels AS (
    SELECT symbol, trade_date, lead(newcomers) OVER (PARTITION BY symbol ORDER BY trade_date) AS y
    FROM daily_bars QUALIFY count(*) OVER (PARTITION BY symbol) > 50 AND y IS NOT NULL
), paired AS (
    SELECT symbol, series, window_size, y,
           unnest(['mean_rel', 'min_rel', 'max_rel', 'median_rel', 'std_rel', 'roll_rank']) AS feature,
           unnest([mean_rel, min_rel, max_rel, median_rel, std_rel, roll_rank]) AS x
    FROM feature_grid JOIN labels USING (symbol, trade_date)
)
SELECT symbol, series, window_size, feature, count(*) AS pairs,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM paired WHERE x IS NOT NULL GROUP BY 1, 2, 3, 4
