-- uses: newest_private_rows
WITH holders AS (
    SELECT symbol, national_id, coalesce(max(shares), 0) AS shares
    FROM (SELECT symbol, national_id, shares FROM newest_private_rows UNION SELECT symbol, '99', NULL
        FROM newest_private_rows)
    WHERE national_id IS NOT NULL GROUP BY ALL
), pro_rata AS (
    SELECT request_id AS issue_id, national_id, symbol, shares, quantity - total AS increase,
           shares * (quantity - total) // total AS allotted
    FROM (SELECT DISTINCT * FROM ledger_requests WHERE kind = 'capital_increase' AND choice = 'cash')
    JOIN (SELECT *, sum(shares) OVER (PARTITION BY symbol) AS total FROM holders) USING (symbol)
    WHERE total > 0 AND quantity > total
)
SELECT issue_id, national_id, symbol, shares,
       (allotted + if(national_id = '99', increase - sum(allotted) OVER (PARTITION BY issue_id), 0))::BIGINT AS rights
FROM pro_rata
