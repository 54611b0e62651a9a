-- uses: trader_daily
SELECT symbol, trade_date, 'newcomer' AS move, holder, full_name, station, buy_volume, sell_volume, shares
FROM trader_daily QUALIFY buy_volume > 0 AND trade_date = min(trade_date) OVER (PARTITION BY symbol, holder)
UNION ALL
SELECT symbol, trade_date, 'leaver', holder, full_name, station, buy_volume, sell_volume, shares
FROM trader_daily WHERE sell_volume > 0 AND shares <= 0
