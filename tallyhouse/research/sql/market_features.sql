-- uses: daily_bars
WITH rolling AS (
    SELECT symbol, trade_date, price, high, low, sellers, newcomers, spread,
           avg(price) OVER last50 / price AS mean50_ratio, avg(price) OVER last20 / price AS mean20_ratio,
           min(price) OVER last20 / price AS min20_ratio, avg(high) OVER last20 / high AS high_mean20_ratio,
           min(high) OVER last20 / high AS high_min20_ratio, min(low) OVER last20 / low AS low_min20_ratio,
           avg(sellers) OVER last50 AS sellers_mean50,
           stddev_samp(spread) OVER last50 / nullif(avg(spread) OVER last50, 0) AS spread_cv50,
           max(sellers) OVER last5 / min(sellers) OVER last5 AS sellers_swing5, avg(high) OVER last20 AS mean_high
    FROM (SELECT *, (high - low) / plain_mean AS spread FROM daily_bars)
    WINDOW last5 AS (PARTITION BY symbol ORDER BY trade_date ROWS 4 PRECEDING),
           last20 AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING),
           last50 AS (PARTITION BY symbol ORDER BY trade_date ROWS 49 PRECEDING)
)
SELECT * EXCLUDE (mean_high),
       coalesce(sellers_mean50 / lag(sellers_mean50) OVER history, 0) AS sellers_growth,
       coalesce(mean_high / lag(mean_high) OVER history, 0) AS high_growth,
       coalesce(sellers_mean50 - lag(sellers_mean50) OVER history, 0) AS sellers_change,
       coalesce(spread_cv50 - lag(spread_cv50) OVER history, 0) AS cv_change,
       coalesce(sellers_swing5 - lag(sellers_swing5) OVER history, 0) AS swing_change
FROM rolling WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
