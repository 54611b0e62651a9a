-- uses: newest_private_rows
WITH holders AS (
    SELECT symbol, coalesce(national_id, '') AS national_id, full_name, snapshot_date,
           first(coalesce(phone, '') ORDER BY shares DESC, coalesce(phone, '') DESC) AS phone, max(shares) AS shares
    FROM newest_private_rows GROUP BY 1, 2, 3, 4
)
SELECT *, (shares::HUGEINT * 10000 // nullif(sum(shares) OVER (PARTITION BY symbol), 0)) / 100 AS pct FROM holders
