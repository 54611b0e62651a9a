SELECT fund, coalesce(d.bank, '') AS bank, d.balance, d.rate_pct::DECIMAL(18, 12) AS nominal,
       coalesce(if(d.payout = 'monthly', 100 * (pow(1 + d.rate_pct / 1200, 12) - 1), d.rate_pct), 0)::DECIMAL(18, 12)
           AS effective
FROM (SELECT symbol AS fund, unnest(deposits) AS d FROM companies WHERE kind = 'fund') WHERE d IS NOT NULL
