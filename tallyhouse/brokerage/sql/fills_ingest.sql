-- uses: classed_deliveries
SELECT account, trade_date, trade_no, symbol, side, volume, price, net_value, commission,
       ts, branch, base_symbol, title, asset_class
FROM classed_deliveries WHERE is_first
