-- uses: station_daily station_brokers
SELECT symbol, trade_date, coalesce(broker, 'unknown') AS broker,
       sum(s.buy_volume)::BIGINT AS buy_volume, sum(s.sell_volume)::BIGINT AS sell_volume,
       coalesce(sum(s.buy_volume * s.buy_price) // nullif(sum(s.buy_volume), 0), 0)::BIGINT AS buy_price,
       coalesce(sum(s.sell_volume * s.sell_price) // nullif(sum(s.sell_volume), 0), 0)::BIGINT AS sell_price,
       list(station ORDER BY station) AS stations
FROM station_daily s LEFT JOIN station_brokers USING (station) GROUP BY 1, 2, 3
