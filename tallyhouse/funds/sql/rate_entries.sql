SELECT fund, r.rate_date, r.title, r.rate_pct::DECIMAL(18, 12) AS rate
FROM (SELECT symbol AS fund, unnest(asset_rates) AS r FROM companies)
WHERE r.rate_date IS NOT NULL AND r.title IS NOT NULL AND r.rate_pct IS NOT NULL
