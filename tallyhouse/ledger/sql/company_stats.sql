-- uses: newest_private_rows
SELECT symbol, snapshot_date, count(*) AS holders, sum(shares)::BIGINT AS total_shares,
       (sum(shares) * 10000)::DECIMAL(38, 0) AS capital
FROM (SELECT symbol, snapshot_date, coalesce(national_id, ''), max(shares) AS shares FROM newest_private_rows
    GROUP BY ALL)
GROUP BY 1, 2
