-- uses: broker_daily station_daily
SELECT b.* REPLACE ((
           SELECT list(struct_pack(s.station, s.buy_volume, s.sell_volume, s.buy_price, s.sell_price) ORDER BY station)
           FROM station_daily s
           WHERE s.symbol = b.symbol AND s.trade_date = b.trade_date AND list_contains(b.stations, station)
       ) AS stations),
       max(buy_volume) OVER session AS largest_buy_volume, max(sell_volume) OVER session AS largest_sell_volume
FROM broker_daily b WINDOW session AS (PARTITION BY symbol, trade_date)
