-- uses: classed_deliveries
SELECT trade_date, symbol, count(*) AS fill_count,
       sum(if(side = 'Buy', net_value, 0))::BIGINT AS buy_value,
       sum(if(side = 'Sell', net_value, 0))::BIGINT AS sell_value
FROM (
    SELECT DISTINCT account, trade_date, trade_no, symbol, side, volume, price, net_value, commission
    FROM classed_deliveries WHERE loaded_at::DATE = trade_date
) GROUP BY 1, 2
