-- uses: fund_deposits
SELECT fund, if(grouping(d.bank) = 1, 'total', 'bank') AS row_kind, coalesce(d.bank, '') AS bank, count(*) AS deposits,
       sum(d.balance)::BIGINT AS balance,
       round_even(sum(effective * 100 * d.balance::DECIMAL(20, 0)) / nullif(sum(d.balance), 0), 0) / 100
           AS effective_pct
FROM fund_deposits d WHERE d.balance IS NOT NULL GROUP BY GROUPING SETS ((fund, d.bank), (fund))
