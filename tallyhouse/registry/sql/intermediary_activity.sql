-- uses: sided_legs session_totals station_brokers
WITH legs AS (
    SELECT symbol, trade_date, 'station' AS intermediary_kind, coalesce(station, 'unknown') AS intermediary, bought,
           sold
    FROM sided_legs
    UNION ALL
    SELECT symbol, trade_date, 'broker', coalesce(broker, 'unknown'), bought, sold
    FROM sided_legs LEFT JOIN station_brokers USING (station)
), days AS (
    SELECT symbol, intermediary_kind, intermediary, trade_date, value / volume AS market_price,
           coalesce(sum(bought), 0)::BIGINT AS buy_volume, coalesce(sum(sold), 0)::BIGINT AS sell_volume
    FROM (SELECT symbol, intermediary_kind, intermediary, min(trade_date) AS since FROM legs GROUP BY ALL)
    JOIN session_totals USING (symbol)
    LEFT JOIN legs USING (symbol, intermediary_kind, intermediary, trade_date)
    WHERE trade_date >= since GROUP BY 1, 2, 3, 4, 5
)
SELECT symbol, intermediary_kind, intermediary, trade_date, buy_volume, sell_volume,
       (sum(buy_volume - sell_volume) OVER so_far)::BIGINT AS net_volume, market_price
FROM days WINDOW so_far AS (PARTITION BY symbol, intermediary_kind, intermediary ORDER BY trade_date)
