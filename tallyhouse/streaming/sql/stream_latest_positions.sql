-- uses: position_rows
SELECT account, symbol, taken_at, volume, market_value FROM position_rows WHERE is_newest
