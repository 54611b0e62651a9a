-- uses: daily_bars
SELECT symbol, trade_date, volume::BIGINT AS volume, value::BIGINT AS traded_value, buyers, sellers,
       value / buyers AS value_per_buyer, value / sellers AS value_per_seller,
       volume / buyers AS volume_per_buyer, volume / sellers AS volume_per_seller,
       value_per_buyer / value_per_seller AS buyer_power
FROM daily_bars
