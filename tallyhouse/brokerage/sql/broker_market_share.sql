-- uses: managed_turnover market_sheet_load
SELECT trade_date, asset_class, broker_value,
       sum(if(asset_class IN (CASE WHEN is_bond THEN 'bond' WHEN is_fund THEN 'fund' ELSE 'stock' END, 'total'),
              traded_value, 0))::BIGINT AS market_value,
       round_even(broker_value::HUGEINT * 10000 / nullif(market_value, 0), 0) / 100 AS share_pct
FROM managed_turnover JOIN market_sheet_load ON sheet_date = trade_date GROUP BY 1, 2, 3
