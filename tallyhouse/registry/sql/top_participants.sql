-- uses: trade_legs station_brokers
WITH volumes AS (
    SELECT symbol, trade_date, 'trader' AS participant_kind, side, holder AS participant, sum(volume)::BIGINT AS volume
    FROM trade_legs GROUP BY ALL
    UNION ALL
    SELECT symbol, trade_date, 'broker', side, coalesce(broker, 'unknown'), sum(volume)::BIGINT
    FROM trade_legs LEFT JOIN station_brokers USING (station) GROUP BY ALL
)
SELECT symbol, trade_date, participant_kind, side,
       row_number() OVER (PARTITION BY symbol, trade_date, participant_kind, side ORDER BY volume DESC, participant)
           AS place,
       participant, volume
FROM volumes QUALIFY place <= 10
