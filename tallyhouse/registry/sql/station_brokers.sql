SELECT station, first(broker ORDER BY ordinal DESC, broker DESC) AS broker
FROM (SELECT buyer_station AS station FROM trades UNION SELECT seller_station FROM trades)
JOIN broker_aliases a ON contains(station, a.alias)
GROUP BY station
