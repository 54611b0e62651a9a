-- Each fund's newest holdings and its deposits, and an empty line without an item in every class.
-- uses: fund_positions fund_deposits
SELECT fund, asset_class, symbol AS item, market_value AS value FROM fund_positions WHERE is_newest
UNION ALL SELECT fund, 'bank', bank, coalesce(balance, 0) FROM fund_deposits
UNION ALL SELECT symbol, unnest(['bank', 'stock', 'corporate', 'government']), NULL, 0 FROM companies
WHERE kind = 'fund'
