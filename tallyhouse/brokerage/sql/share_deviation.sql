-- uses: broker_market_share managed_turnover
WITH shares AS (
    SELECT 'market' AS report, trade_date, asset_class, broker_value AS part, market_value AS whole,
           coalesce(share_pct, 0) AS pct, round(pct * 100) AS hundredths
    FROM broker_market_share
    UNION ALL
    SELECT 'managed', trade_date, asset_class, managed_value, broker_value, coalesce(managed_ratio * 100, 0) AS pct,
           pct * 100
    FROM managed_turnover
), deviations AS (
    SELECT report, trade_date, asset_class, part // 1000000 AS part_millions, whole // 1000000 AS whole_millions,
           pct AS share_pct,
           round_even(hundredths - avg(hundredths) OVER (PARTITION BY report, asset_class), 0) / 100 AS deviation
    FROM shares
)
SELECT *, max(abs(deviation)) OVER (PARTITION BY report, asset_class) AS largest_deviation
FROM deviations WHERE trade_date >= DATE '2024-01-01'
