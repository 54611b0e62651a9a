-- uses: trade_legs register_rows station_brokers
WITH last_legs AS (
    SELECT * FROM trade_legs QUALIFY ticket = max(ticket) OVER (PARTITION BY symbol, holder, side, trade_date)
), stamped AS (
    SELECT r.symbol, report_date, r.holder, shares, b.station AS buy_station,
           coalesce(s.station, b.station) AS sell_station
    FROM register_rows r
    ASOF LEFT JOIN (FROM last_legs WHERE side = 'buy') b
        ON b.symbol = r.symbol AND b.holder = r.holder AND r.report_date >= b.trade_date
    ASOF LEFT JOIN (FROM last_legs WHERE side = 'sell') s
        ON s.symbol = r.symbol AND s.holder = r.holder AND r.report_date >= s.trade_date
)
SELECT symbol, report_date, holder, shares,
       buy_station, if(buy_station IS NULL, 'house', coalesce(b.broker, 'unknown')) AS buy_broker,
       sell_station, if(sell_station IS NULL, 'house', coalesce(s.broker, 'unknown')) AS sell_broker
FROM stamped
LEFT JOIN station_brokers b ON b.station = buy_station
LEFT JOIN station_brokers s ON s.station = sell_station
