-- uses: market_features
WITH scored AS (
    SELECT *, coalesce((x - avg(x) OVER history) / nullif(stddev_samp(x) OVER history, 0), 0) AS z
    FROM (
        SELECT symbol, trade_date, unnest([1, 2, 3, 4]) AS score,
               unnest([coalesce(spread_cv50, 0), -sellers_mean50, -sellers_swing5, -min20_ratio]) AS x
        FROM market_features
    ) WINDOW history AS (PARTITION BY symbol, score)
)
SELECT symbol, trade_date, max(z) FILTER (score = 1) AS fluctuation, max(z) FILTER (score = 2) AS seller_consensus,
       max(z) FILTER (score = 3) AS fear, max(z) FILTER (score = 4) AS price_floor
FROM scored GROUP BY 1, 2
