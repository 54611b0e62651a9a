-- uses: classed_deliveries
SELECT account, trade_date, trade_no, symbol, side, volume, price, net_value, commission, title,
       coalesce(contains(title, 'صندوق'), false) AS is_fund
FROM classed_deliveries WHERE is_first_in_time
