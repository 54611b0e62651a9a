-- uses: position_rows
WITH large AS (
    SELECT * FROM position_rows p, (VALUES ('full', 500000000), ('dashboard', 1500000000)) AS lists(list_name, minimum)
    WHERE ends_day AND market_value >= minimum AND symbol IN (SELECT symbol || '1' FROM companies WHERE watched)
      AND (list_name = 'full' OR NOT EXISTS (FROM companies c WHERE p.account IN (c.account, c.reserve_account)))
    QUALIFY position_date = max(position_date) OVER (PARTITION BY list_name, account)
), totals AS (
    SELECT list_name, account, min(customer) AS customer, position_date, count(*) AS holdings,
           sum(market_value)::BIGINT AS market_value, list(symbol ORDER BY symbol) AS symbols
    FROM large GROUP BY list_name, account, position_date
)
SELECT list_name, account, row_number() OVER (PARTITION BY list_name ORDER BY market_value DESC, account) AS place,
       customer, position_date, holdings, market_value, symbols
FROM totals QUALIFY list_name = 'full' OR place <= 15
