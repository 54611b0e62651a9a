-- uses: fills_ingest
SELECT c.symbol AS fund, trade_date, sum(if(side = 'Buy', volume, 0))::BIGINT AS bought,
       sum(if(side = 'Sell', volume, 0))::BIGINT AS sold, bought - sold AS net_units
FROM fills_ingest f JOIN companies c ON f.symbol = c.symbol || '1'
WHERE kind = 'fund' AND f.account IS DISTINCT FROM maker_account GROUP BY 1, 2
