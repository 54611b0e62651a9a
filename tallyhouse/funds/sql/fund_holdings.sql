-- uses: fund_positions
SELECT fund, position_date AS holding_date, symbol, title, asset_class, volume, market_value,
       market_value / nullif(volume, 0) AS unit_price,
       (sum(market_value) OVER (PARTITION BY fund, position_date))::BIGINT AS fund_value
FROM fund_positions WHERE ends_day
