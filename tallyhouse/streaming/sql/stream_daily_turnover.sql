-- uses: classed_deliveries
SELECT trade_date, asset_class, count(*) AS fill_count,
       sum(if(side = 'Buy', net_value, 0))::BIGINT AS buy_value,
       sum(if(side = 'Sell', net_value, 0))::BIGINT AS sell_value
FROM classed_deliveries WHERE is_first_in_time GROUP BY 1, 2
